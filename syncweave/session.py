"""Session helpers: settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a sync application wants at any scale.  AQE re-plans joins from
# runtime sizes (turning a small shuffled side into a broadcast only once its
# real size is known) and splits skewed join partitions, which matters here:
# one CRM account owns a large share of all domains.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.python.filterPushdown.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "syncweave", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All CRM and checkpoint times are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Work folders made for local sessions that name none, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for landed files, snapshots and streaming checkpoints.

    A cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="syncweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan must not be recomputed differently (sampled range
    bounds) or would otherwise grow with every iteration.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the work root for one job run."""
    return f"{work_root(spark)}/syncweave/{purpose}-{uuid.uuid4().hex[:12]}"
