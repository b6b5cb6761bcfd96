"""The command-line runner."""

from __future__ import annotations

import os

from syncweave.__main__ import _typed, main
from syncweave.jobs import runs


def test_parameters_take_the_type_of_their_default():
    assert _typed(runs.backfill_windows, "step_days", "7") == 7
    assert _typed(runs.json_page_sink, "page_size", "500") == 500
    assert _typed(runs.json_page_sink, "run_id", "r9") == "r9"


def test_a_job_writes_its_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    main(["run_counts", os.path.join(data_dir, "sf0.001"), "--param", "now=2024-12-01T00:00:00Z", "--output", out])
    rows = {r.entity: r.records for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"organisation", "domainRelation"}
