"""Declared-schema scans of the CRM exports and application tables.

Every table is read with the schema in ``syncweave.spec``, never an inferred
one, so a column that changes type upstream fails the scan instead of
silently changing the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncweave.spec import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of the files that land under its path."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob lets the file source take either one file or a folder of parts; this one matches no other name.
    path = table_path(folder, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
