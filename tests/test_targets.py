"""Target-table jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from syncweave.jobs import targets as t
from tests.compare import assert_same, duck

CASES = [
    (t.update_organisation, t.UPDATE_ORGANISATION_SQL),
    (t.update_domain, t.UPDATE_DOMAIN_SQL),
    (t.update_counts, t.UPDATE_COUNTS_SQL),
    (t.target_drift, t.TARGET_DRIFT_SQL),
    (t.find_dangling_keys, t.FIND_DANGLING_KEYS_SQL),
    (t.null_columns, t.NULL_COLUMNS_SQL),
    (t.insert_unkeyed, t.INSERT_UNKEYED_SQL),
    (t.full_refresh_with_null_out, t.FULL_REFRESH_WITH_NULL_OUT_SQL),
    (t.salesforce_id_health, t.SALESFORCE_ID_HEALTH_SQL),
    (t.domain_name_mismatches, t.DOMAIN_NAME_MISMATCHES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), duck(folder), sql)
