"""Record-level jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from syncweave.jobs import records as r
from tests.compare import assert_same, duck

CASES = [
    (r.entity_scan, r.ENTITY_SCAN_SQL),
    (r.account_change_set, r.ACCOUNT_CHANGE_SET_SQL),
    (r.domain_change_set, r.DOMAIN_CHANGE_SET_SQL),
    (r.changed_between, r.CHANGED_BETWEEN_SQL),
    (r.late_change_overlap, r.LATE_CHANGE_OVERLAP_SQL),
    (r.build_lookup, r.BUILD_LOOKUP_SQL),
    (r.attach_parent, r.ATTACH_PARENT_SQL),
    (r.find_orphans, r.FIND_ORPHANS_SQL),
    (r.orphan_change_set, r.ORPHAN_EXTRACT_SQL),
    (r.domains_without_owner, r.DOMAINS_WITHOUT_OWNER_SQL),
    (r.unkeyed_records, r.UNKEYED_RECORDS_SQL),
    (r.external_id_conflicts, r.EXTERNAL_ID_CONFLICTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), duck(folder), sql)
