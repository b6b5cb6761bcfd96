"""Target tables stored in key buckets, of which a run rewrites those it touches.

Every row belongs to the bucket of its key's hash.  A run writes the next
state of some buckets under its own id, and its commit marker lists for every
bucket the run that wrote it last.  Readers put a table together from these;
buckets that no run has written yet come from the table's initial rows.  So a
change to one key costs one bucket, whatever the size of the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.sources.store import RunStore

# A table gets one bucket for so many of its initial rows, and at least so many buckets.
ROWS_IN_BUCKET = 1_000_000
LEAST_BUCKETS = 8

_BUCKET = "_bucket"


class BucketedTable:
    """One target table; ``initial`` holds its rows before the first run."""

    def __init__(self, store: RunStore, name: str, key: str, initial: DataFrame):
        self.store, self.name, self.key, self.initial = store, name, key, initial
        layout = store.latest_layout(name)
        if layout is None:
            layout = {"buckets": max(LEAST_BUCKETS, initial.count() // ROWS_IN_BUCKET), "runs": {}}
        self.buckets: int = layout["buckets"]
        self.runs: dict[str, str] = layout["runs"]

    def _bucket_of(self, key: Column) -> Column:
        typed = key.cast(self.initial.schema[self.key].dataType)
        return F.pmod(F.xxhash64(typed), F.lit(self.buckets)).cast("int")

    def touched(self, changes: DataFrame, key: str) -> set[int]:
        """The buckets that hold the keys of ``changes``."""
        return {row[0] for row in changes.select(self._bucket_of(F.col(key))).distinct().collect()}

    def all_buckets(self) -> set[int]:
        return set(range(self.buckets))

    def rows(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows, of the given buckets only if any are given."""
        written_by = defaultdict(list)
        for bucket in self.all_buckets() if buckets is None else buckets:
            written_by[self.runs.get(str(bucket))].append(bucket)
        schema = T.StructType([*self.initial.schema.fields, T.StructField(_BUCKET, T.IntegerType())])
        parts = [self.initial.limit(0)]
        for run_id, held in written_by.items():
            if run_id:
                rows = self.store.spark.read.schema(schema).parquet(self.store.table_path(self.name, run_id))
                parts.append(rows.where(F.col(_BUCKET).isin(held)).drop(_BUCKET))
            elif len(held) == self.buckets:
                parts.append(self.initial)
            else:
                parts.append(self.initial.where(self._bucket_of(F.col(self.key)).isin(held)))
        return reduce(DataFrame.unionByName, parts[1:] or parts)

    def write(self, run_id: str, rows: DataFrame, buckets: set[int]) -> dict:
        """Write the next state of ``buckets``, whose rows are ``rows``.

        Returns the layout that the run's commit marker must list.
        """
        placed = rows.select(*self.initial.columns, self._bucket_of(F.col(self.key)).alias(_BUCKET))
        (
            placed.repartition(_BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(_BUCKET)
            .parquet(self.store.table_path(self.name, run_id))
        )
        return {"buckets": self.buckets, "runs": self.runs | {str(bucket): run_id for bucket in sorted(buckets)}}
