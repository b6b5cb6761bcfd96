"""Checkpoint, run-time and run-statistics jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from syncweave.jobs import control as c
from tests.compare import assert_same, duck

CASES = [
    (c.parse_checkpoint, c.PARSE_CHECKPOINT_SQL),
    (c.advance_checkpoint, c.ADVANCE_CHECKPOINT_SQL),
    (c.format_run_time, c.FORMAT_RUN_TIME_SQL),
    (c.run_counts, c.RUN_COUNTS_SQL),
    (c.run_stats_upsert, c.RUN_STATS_UPSERT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), duck(folder), sql)
