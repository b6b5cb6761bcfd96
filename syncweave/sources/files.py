"""Landing change sets as files and reading them back.

CSV is written UTF-8 with a header and ``\\n`` line ends, quotes escaped by
doubling, and no whitespace trimming, and read back with a declared schema
and ``multiLine`` so that commas, quotes, line breaks and padding in names
survive the round trip, and nulls stay distinct from empty text.
Timestamps are written to the microsecond.  A ``multiLine`` read cannot
split a file, so landings keep the writer's partitioning and produce many
part files.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Nulls are written as \N so that an empty string and a null stay apart.  Text
# that starts with a backslash gets another one in front, so \N stays text.
NULL_MARK = "\\N"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": NULL_MARK,
    "emptyValue": '""',
}

CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Land a frame as CSV part files under ``path``, replacing earlier output."""
    marked = {name: F.when(F.startswith(name, F.lit("\\")), F.concat(F.lit("\\"), name)).otherwise(F.col(name)) for name in _texts(df)}
    df.withColumns(marked).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read landed CSV with its declared schema, never inferred types."""
    landed = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(paths)
    plain = {name: F.when(F.startswith(name, F.lit("\\")), F.substring(name, 2, 2**31 - 1)).otherwise(F.col(name)) for name in _texts(landed)}
    return landed.withColumns(plain)


def _texts(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string"]


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly under a landed folder (no markers)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            names.append(status.getPath().toString())
    return sorted(names)


def write_json_pages(df: DataFrame, path: str, page_size: int, order_cols: list[str], run_id: str) -> DataFrame:
    """Land each entity's rows as numbered JSON pages of ``page_size`` rows.

    ``df`` carries an ``entity`` column.  Rows are numbered densely per
    entity in ``order_cols`` order; page p holds rows (p-1)*size+1 .. p*size,
    so every page but the last is full.  Pages are folders
    ``entity=<e>/run_id=<r>/file_key=crm-changes-<e>-<r>.<page>.json`` with
    one part file each.  An entity without rows lands nothing.  Returns the
    page rows that were written (entity, run_id, page, file_key + row data).
    """
    from syncweave.operators.merge import assign_dense_ids

    numbered = assign_dense_ids(df, ["entity"] + order_cols, 0, id_col="_n")
    # One row per entity.  Broadcast, as a shuffle by entity would send each entity's rows to one task.
    firsts = F.broadcast(numbered.groupBy("entity").agg(F.min("_n").alias("_first")))
    paged = numbered.join(firsts, "entity").withColumn(
        "page", (F.floor((F.col("_n") - F.col("_first")) / F.lit(page_size)) + 1).cast("int")
    )
    paged = paged.withColumn("run_id", F.lit(run_id)).withColumn(
        "file_key",
        F.concat(F.lit("crm-changes-"), F.col("entity"), F.lit("-"), F.col("run_id"), F.lit("."), F.lpad(F.col("page").cast("string"), 6, "0"), F.lit(".json")),
    ).drop("_n", "_first")
    data_cols = [c for c in paged.columns if c not in ("entity", "run_id", "file_key", "page")]
    (
        paged.repartition("entity", "file_key")
        .select(*data_cols, "entity", "run_id", "file_key")
        .write.mode("overwrite")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .partitionBy("entity", "run_id", "file_key")
        .json(path)
    )
    return paged


# Characters that the name of a partition folder holds as %XX.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_json_folders(df: DataFrame, records: str, path: str) -> None:
    """Land the array ``records`` of each row as a JSON file, one element a line.

    The other columns tell the rows apart and name each file's folder, as in
    ``partitionBy``.  An empty array lands nothing.
    """
    names = [c for c in df.columns if c != records]
    full = df.where(F.size(records) > 0)
    spark = df.sparkSession
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toUri()
    if target.getScheme() != "file":
        rows = full.select(F.explode(records).alias("_r"), *names).select("_r.*", *names)
        rows.repartition(*names).write.partitionBy(*names).json(path)
        return

    # On mounted disks Hadoop may start a process for each file and folder to set
    # its permissions, which takes longer than the data.  So tasks write there directly.
    root = target.getPath()

    def folder_name(name: str, value: str | None) -> str:
        shown = _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__"
        return f"{name}={shown}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, *values in zip(*(column.to_pylist() for column in batch.columns)):
                folder = os.path.join(root, *map(folder_name, names, values))
                os.makedirs(folder, exist_ok=True)
                # Renamed when whole, so that a repeated task never leaves half a file.
                part = os.path.join(folder, f".{uuid.uuid4().hex}")
                with open(part, "w", encoding="utf-8", newline="") as out:
                    out.write(text + "\n")
                os.replace(part, os.path.join(folder, "part-00000.json"))
            yield pa.RecordBatch.from_pydict({"files": pa.array([batch.num_rows], pa.int64())})

    lines = F.array_join(F.transform(records, lambda r: F.coalesce(F.to_json(r), F.lit("{}"))), "\n")
    texts = full.select(lines, *(F.col(name).cast("string") for name in names))
    texts.mapInArrow(write, "files long").write.format("noop").mode("overwrite").save()
