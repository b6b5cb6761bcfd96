"""Continuous sync with Structured Streaming.

Both CRM exports are read as file streams.  Each micro-batch is handled in
``foreachBatch``: its rows are reduced to one winner per target key (latest
change wins, by LastModifiedDate then CRM id), that delta is written under
the batch id, and a commit marker for the batch is written last.  A batch
costs what its own rows cost, whatever the size of the state.  The state is
the fold of every committed delta with the same ``max`` over (time, id),
which is commutative and idempotent: batches may arrive in any order, and a
replayed batch (at-least-once delivery) rewrites its own delta with the same
rows.  A batch whose marker exists is skipped outright.  Progress lives in
the stream's ``checkpointLocation``, so a restarted stream resumes where it
stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.sources.files import read_csv, write_csv
from syncweave.sources.local import local_rows
from syncweave.sources.store import RunStore
from syncweave.sources.tables import stream_table
from syncweave.spec import DOMAIN, ORGANISATION, EntitySpec

CHANGE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("salesforce_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("lastmodifieddate", T.TimestampType()),
    ]
)


def change_rows(stream: DataFrame, spec: EntitySpec, since: dt.datetime) -> DataFrame:
    """Every image row changed after ``since`` (repeats kept), normalised."""
    return stream.where(F.col(spec.modified_col) > F.lit(since)).select(
        F.lit(spec.model).alias("model"),
        F.col("Id").alias("salesforce_id"),
        F.col("Name").alias("name"),
        F.col("external_id__c").alias("id"),
        F.col(spec.modified_col).alias("lastmodifieddate"),
    )


def crm_change_stream(
    spark: SparkSession,
    folder: str,
    since: dt.datetime,
    specs: tuple[EntitySpec, ...] = (ORGANISATION, DOMAIN),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Both CRM exports as one stream of normalised change rows."""
    parts = [change_rows(stream_table(spark, folder, s.source_table, max_files_per_trigger), s, since) for s in specs]
    return reduce(DataFrame.unionByName, parts)


class BatchCommitter:
    """Runs a batch function once per batch id and commits it with a marker.

    ``handle(batch_df, batch_id, store, run_id)`` writes the batch's outputs
    under ``run_id``; the marker written after it makes them visible.  Every
    ``compact_every`` batches, ``compact(store)`` folds the deltas so far.
    """

    def __init__(self, store: RunStore, tables: list[str], handle: Callable, kind: str, compact=None, compact_every: int = 50):
        self.store, self.tables, self.handle, self.kind = store, tables, handle, kind
        self.compact, self.compact_every = compact, compact_every

    def run_id(self, batch_id: int) -> str:
        return f"batch-{batch_id:012d}"

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        run_id = self.run_id(batch_id)
        if self.store.is_committed(run_id):
            return
        self.handle(batch_df, batch_id, self.store, run_id)
        self.store.commit(run_id, self.tables, kind=self.kind)
        if self.compact is not None and (batch_id + 1) % self.compact_every == 0:
            self.compact(self.store)


def run_stream(stream: DataFrame, committer: BatchCommitter, checkpoint_location: str) -> None:
    """Process everything available now, then stop."""
    query = (
        stream.writeStream.foreachBatch(committer)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def committed_deltas(store: RunStore, table: str, schema: T.StructType) -> DataFrame | None:
    """The latest compacted base of ``table`` plus every committed batch delta
    after it (None before the first batch)."""
    records = store.commit_records()
    bases = [r for r in records if r["kind"] == "compact" and f"{table}_base" in r["tables"]]
    base = max(bases, key=lambda r: r["upto"]) if bases else None
    runs = sorted(
        r["run_id"]
        for r in records
        if r["run_id"].startswith("batch-") and table in r["tables"] and (base is None or r["run_id"] > base["upto"])
    )
    paths = [store.table_path(table, r) for r in runs]
    if base is not None:
        paths.append(store.table_path(f"{table}_base", base["run_id"]))
    if not paths:
        return None
    return store.spark.read.schema(schema).parquet(*paths)


def compact_deltas(store: RunStore, table: str, schema: T.StructType, keys: list[str], order: list[str]) -> None:
    """Fold the base and every delta after it into a new base, so readers
    open one folder instead of one per batch.  The fold is the same
    latest-wins ``max``, so the state read is unchanged."""
    records = store.commit_records()
    upto = max((r["run_id"] for r in records if r["run_id"].startswith("batch-") and table in r["tables"]), default=None)
    rows = committed_deltas(store, table, schema)
    if rows is None or upto is None:
        return
    run_id = f"compact-{table}-{upto}"
    store.write_table(f"{table}_base", run_id, fold_latest(None, rows, keys, order, []))
    store.commit(run_id, [f"{table}_base"], kind="compact", upto=upto)


def committed_batches(store: RunStore) -> list[str]:
    """Run ids of committed batches (one small row per batch)."""
    return sorted(r["run_id"] for r in store.commit_records() if r["run_id"].startswith("batch-"))


# streaming extract: land each batch's rows exactly once


def land_batch(batch_df: DataFrame, batch_id: int, store: RunStore, run_id: str) -> None:
    """Land a batch's change rows and its per-model statistics."""
    write_csv(batch_df, store.landing_path(run_id, "changes"))
    stats = read_csv(batch_df.sparkSession, store.landing_path(run_id, "changes"), CHANGE_ROW_SCHEMA)
    stats.groupBy("model").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "batch_id", F.lit(batch_id)
    ).coalesce(1).write.mode("overwrite").json(store.landing_path(run_id, "stats"))


def landed_changes(spark: SparkSession, store: RunStore) -> DataFrame:
    """Every row landed by a committed batch."""
    paths = [store.landing_path(r, "changes") for r in committed_batches(store)]
    if not paths:
        return local_rows(spark, [], CHANGE_ROW_SCHEMA)
    return read_csv(spark, paths, CHANGE_ROW_SCHEMA)


# streaming state: latest change per key


def fold_latest(state: DataFrame | None, rows: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """The latest row per key over the old state and new rows: greatest
    ``order`` columns win; ties are settled by the values themselves."""
    cols = keys + order + [v for v in values if v not in order]
    merged = rows.select(*cols) if state is None else state.select(*cols).unionByName(rows.select(*cols))
    best = F.max(F.struct(*order, *[v for v in values if v not in order])).alias("_b")
    return merged.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols if c not in keys])
