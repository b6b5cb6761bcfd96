"""Run-scoped storage: snapshots, commit markers, checkpoints and run statistics.

Parquet has no transactions, so every run writes its outputs under paths that
carry its run id and are never reused: nothing is ever written over a table
that is being read.  A run becomes visible only when its commit marker - one
small JSON file written last - exists; readers take the newest committed run.
The checkpoint of a run is saved in that same run, so targets and
checkpoint advance together or not at all.  A single writer per store is
assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.operators.joins import broadcast_if_small
from syncweave.session import reliable_checkpoint
from syncweave.sources.local import local_rows
from syncweave.spec import SYNC_RUN_STATS_SCHEMA, UTC

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
    ]
)

CHECKPOINT_SCHEMA = T.StructType(
    [T.StructField("entity", T.StringType()), T.StructField("last_checked", T.TimestampType())]
)


def new_run_id(now: dt.datetime | None = None) -> str:
    stamp = (now or dt.datetime.now(UTC)).astimezone(UTC).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


class RunStore:
    """Snapshots of named tables, one folder per committed run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commit markers seen so far; with a single writer per store only
        # this instance adds markers, so the folder is listed once.
        self._records: list[dict] | None = None

    # layout
    def table_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/tables/{table}/run_id={run_id}"

    def landing_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/landing/run_id={run_id}/{name}"

    def checkpoint_path(self, run_id: str) -> str:
        return f"{self.root}/checkpoints/run_id={run_id}"

    def commit_path(self, run_id: str) -> str:
        return f"{self.root}/commits/{run_id}.json"

    # writes
    def write_table(self, table: str, run_id: str, df: DataFrame) -> str:
        """Write one table's next state for a run (not yet visible)."""
        path = self.table_path(table, run_id)
        df.write.mode("overwrite").parquet(path)
        return path

    def write_checkpoint(self, run_id: str, checkpoints: DataFrame) -> str:
        path = self.checkpoint_path(run_id)
        checkpoints.select("entity", F.col("last_checked").cast("timestamp")).write.mode("overwrite").parquet(path)
        return path

    def commit(self, run_id: str, tables: list[str], kind: str = "sync", **extra) -> None:
        """Write the run's commit marker; its outputs become visible at once.

        The marker is a small JSON file written under a temporary name and
        renamed into place, so readers see it whole or not at all.
        """
        body = {
            "run_id": run_id,
            "committed_at": dt.datetime.now(UTC).isoformat(),
            "kind": kind,
            "tables": list(tables),
            **extra,
        }
        final = self.commit_path(run_id)
        fs, target = _fs(self.spark, final)
        jvm = self.spark.sparkContext._jvm
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/_tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, True)
        out.write(bytearray(json.dumps(body).encode("utf-8")))
        out.close()
        if not fs.rename(tmp, target):
            fs.delete(tmp, False)
            raise RuntimeError(f"could not commit run {run_id}")
        if self._records is not None:
            self._records.append(body)

    # reads
    def is_committed(self, run_id: str) -> bool:
        return path_exists(self.spark, self.commit_path(run_id))

    def commit_records(self) -> list[dict]:
        """Every commit marker (one small JSON file per committed run)."""
        if self._records is None:
            self._records = self._load_records()
        return list(self._records)

    def _load_records(self) -> list[dict]:
        fs, folder = _fs(self.spark, f"{self.root}/commits")
        if not fs.exists(folder):
            return []
        records = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if not name.endswith(".json") or name.startswith("_"):
                continue
            stream = fs.open(status.getPath())
            try:
                data = bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
            finally:
                stream.close()
            records.append(json.loads(data.decode("utf-8")))
        return records

    def commits(self) -> DataFrame:
        rows = [
            (r["run_id"], dt.datetime.fromisoformat(r["committed_at"]), r["kind"], r["tables"])
            for r in self.commit_records()
        ]
        return local_rows(self.spark, rows, COMMIT_SCHEMA)

    def latest_run(self, table: str | None = None) -> str | None:
        """The newest committed run (that wrote ``table``, if given)."""
        best = None
        for r in self.commit_records():
            if table is not None and table not in r["tables"]:
                continue
            key = (r["committed_at"], r["run_id"])
            if best is None or key > best:
                best = key
        return None if best is None else best[1]

    def latest_layout(self, table: str) -> dict | None:
        """Which run wrote each bucket of a bucketed table last, by the newest marker that lists it."""
        listed = [r for r in self.commit_records() if table in r.get("layouts", {})]
        return max(listed, key=lambda r: (r["committed_at"], r["run_id"]))["layouts"][table] if listed else None

    def read_table(self, table: str, schema: T.StructType, run_id: str | None = None) -> DataFrame | None:
        run_id = run_id or self.latest_run(table)
        if run_id is None:
            return None
        return self.spark.read.schema(schema).parquet(self.table_path(table, run_id))

    def read_checkpoint(self, run_id: str | None = None) -> DataFrame | None:
        run_id = run_id or self.latest_run("checkpoint")
        if run_id is None:
            return None
        return self.spark.read.schema(CHECKPOINT_SCHEMA).parquet(self.checkpoint_path(run_id))


class RunStatsStore:
    """Run statistics history, partitioned by entity and run month.

    Writing a run merges its rows into the (entity, month) partitions they
    belong to: a row with the same (entity, as_at_datetime) is replaced,
    every other row is kept, and only the touched partitions are rewritten
    (dynamic partition overwrite).  The merged partitions are checkpointed
    before the overwrite, so nothing is written over files being read.
    """

    _SCHEMA = T.StructType(
        [
            T.StructField("as_at_datetime", T.StringType()),
            T.StructField("records", T.LongType()),
            T.StructField("entity", T.StringType()),
            T.StructField("run_month", T.StringType()),
        ]
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = root.rstrip("/") + "/run_stats"

    @staticmethod
    def _month(as_at: F.Column) -> F.Column:
        seconds = as_at.try_cast("decimal(20,6)")
        return F.coalesce(F.date_format(F.timestamp_seconds(seconds), "yyyy-MM"), F.lit("unknown"))

    def write(self, rows: DataFrame) -> None:
        new = rows.select("as_at_datetime", "records", "entity", self._month(F.col("as_at_datetime")).alias("run_month"))
        if path_exists(self.spark, self.path):
            old = self.spark.read.schema(self._SCHEMA).parquet(self.path)
            touched = broadcast_if_small(new.select("entity", "run_month").distinct())
            kept = old.join(touched, ["entity", "run_month"], "left_semi").join(
                new.select("entity", "as_at_datetime"), ["entity", "as_at_datetime"], "left_anti"
            )
            new = reliable_checkpoint(kept.unionByName(new))
        (
            new.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("entity", "run_month")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """The history, one row per (entity, as_at_datetime)."""
        if not path_exists(self.spark, self.path):
            return local_rows(self.spark, [], SYNC_RUN_STATS_SCHEMA)
        rows = self.spark.read.schema(self._SCHEMA).parquet(self.path)
        return rows.groupBy("entity", "as_at_datetime").agg(F.max("records").alias("records"))
