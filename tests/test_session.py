"""Session helpers: the shared work folder and the settings jobs rely on."""

from __future__ import annotations

from syncweave.session import RECOMMENDED_CONF, ensure_utc, new_workspace, reliable_checkpoint, work_root


def test_work_root_is_the_sessions_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_workspaces_are_never_reused(spark):
    first, second = new_workspace(spark, "x"), new_workspace(spark, "x")
    assert first != second and first.startswith(work_root(spark))


def test_reliable_checkpoint_cuts_lineage(spark):
    df = reliable_checkpoint(spark.range(10).selectExpr("id * 2 AS v"))
    assert sorted(r.v for r in df.collect()) == list(range(0, 20, 2))
    assert "LogicalRDD" in df._jdf.queryExecution().analyzed().toString()


def test_sessions_run_in_utc(spark):
    ensure_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC" == RECOMMENDED_CONF["spark.sql.session.timeZone"]
