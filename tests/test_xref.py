"""Xref merge jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from syncweave.jobs import xref as x
from tests.compare import assert_same, duck

CASES = [
    (x.stage_lookup, x.STAGE_LOOKUP_SQL),
    (x.lookup_rejects, x.LOOKUP_REJECTS_SQL),
    (x.latest_per_key, x.LATEST_PER_KEY_SQL),
    (x.resolve_content_type, x.RESOLVE_CONTENT_TYPE_SQL),
    (x.match_existing, x.MATCH_EXISTING_SQL),
    (x.xref_update, x.XREF_UPDATE_SQL),
    (x.xref_insert, x.XREF_INSERT_SQL),
    (x.xref_upsert, x.XREF_UPSERT_SQL),
    (x.xref_assign_ids, x.XREF_ASSIGN_IDS_SQL),
    (x.reconcile_counts, x.RECONCILE_COUNTS_SQL),
    (x.xref_key_duplicates, x.XREF_KEY_DUPLICATES_SQL),
    (x.xref_dangling_objects, x.XREF_DANGLING_OBJECTS_SQL),
    (x.xref_stale_ids, x.XREF_STALE_IDS_SQL),
    (x.xref_noncanonical_object_ids, x.XREF_NONCANONICAL_OBJECT_IDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_noncanonical_object_ids_are_found(spark):
    # Made-up xref rows: padded, zero-filled, canonical and non-numeric ids.
    ids = ["42", " 42 ", "0042", "x1", "0", "000", "42.0", "-1", "0" * 40 + "7"]
    rows = spark.createDataFrame([(i, key, 7, None) for i, key in enumerate(ids)], "id bigint, object_id string, content_type_id int, salesforce_id string")
    got = {r.id: (r.canonical_object_id, r.canonical_exists) for r in x.noncanonical_object_ids(rows).collect()}
    assert got == {1: ("42", True), 2: ("42", True), 5: ("0", True), 8: ("7", False)}
