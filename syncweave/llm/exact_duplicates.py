"""Exact deduplication by a stream that never forgets a text.

The stream keeps one row of state per distinct text, on disk and without
expiry: the digest, the id of the copy that stays and where its content lies.
Copies that arrive later, in the same run or another, meet that state.  Equal
digests are only a hit; the full bytes of all hits are compared afterwards.

Texts are equal when they are identical after lower-casing A-Z.  Of equal
texts the row with the largest id stays (null counts as smallest; of rows that
share the id, the last by file and position).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.llm.common import lower_ascii, read_parquet, saved, whole_text
from syncweave.session import new_workspace

_STATE = "spark.sql.streaming.stateStore."
_ON_DISK = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every partition of the state reserves some megabytes of disk ahead.
    f"{_STATE}rocksdb.allowFAllocate": "false",
}


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def in_files(documents: DataFrame) -> DataFrame:
    """The same rows, saved first unless they come straight from Parquet files."""
    try:
        documents.select("_metadata.row_index")
        return documents
    except AnalysisException:
        return saved(documents, "documents")


def locator() -> Column:
    """Where a row lies: its Parquet file and its position there."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def track_copies(arrivals: DataFrame, checkpoint: str, groups: str) -> None:
    """Take all rows that have arrived into the keyed state, then stop.

    ``arrivals`` is a stream of (id, locator, digest).  Each batch writes the
    groups it changed to a folder of its own under ``groups``; a batch that is
    run again after a failure writes the same folder again.  Calling this with
    the same checkpoint goes on from where the last run ended.
    """
    spark = arrivals.sparkSession
    changed = arrivals.groupBy("digest").agg(
        F.max(F.struct("id", "locator")).alias("holder"), F.count(F.lit(1)).alias("copies")
    )
    before = {name: spark.conf.get(name, None) for name in _ON_DISK}
    for name, value in _ON_DISK.items():
        spark.conf.set(name, value)
    try:
        query = (
            changed.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(lambda rows, batch: rows.write.mode("overwrite").parquet(f"{groups}/batch={batch}"))
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _differing(located: DataFrame, hits: DataFrame) -> DataFrame:
    """Digests shared by texts whose bytes differ.

    Comparing the least and the greatest text of a digest needs two texts per
    task and digest, however many copies there are.
    """
    texts = located.select("locator", "text").join(hits.select("locator", "digest"), "locator")
    ends = texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    return ends.where("least != greatest").select("digest")


def mark_copies(
    documents: DataFrame, key: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = text_digest
) -> DataFrame:
    """One row per document: id, locator, digest, keep_id, copies and kept.

    A null text counts as empty.  Of every group of equal texts exactly one row
    is kept, also when rows are repeated whole.
    """
    spark = documents.sparkSession
    located = in_files(documents).select(
        F.col(key).alias("id"), lower_ascii(whole_text(text)).alias("text"), locator().alias("locator")
    )
    arrived = saved(located.select("id", "locator", digest(F.col("text")).alias("digest")), "arrivals")
    work = new_workspace(spark, "copies")
    stream = spark.readStream.schema(arrived.schema).parquet(arrived.inputFiles()[0].rsplit("/", 1)[0])
    track_copies(stream, f"{work}/checkpoint", f"{work}/groups")
    groups = (
        spark.read.schema("digest binary, holder struct<id:long,locator:struct<file:string,row:long>>, copies long")
        .parquet(f"{work}/groups/*")
        .groupBy("digest")
        .agg(F.max("holder").alias("holder"), F.max("copies").alias("copies"))
    )
    marked = saved(arrived.join(groups, "digest"), "marked")
    differing = saved(_differing(located, marked.where("copies > 1")), "differing")
    if not differing.isEmpty():
        marked = _by_full_text(marked, located, differing)
    return marked.select(
        "id",
        "locator",
        "digest",
        F.col("holder.id").alias("keep_id"),
        "copies",
        (F.col("locator") == F.col("holder.locator")).alias("kept"),
    )


def _by_full_text(marked: DataFrame, located: DataFrame, differing: DataFrame) -> DataFrame:
    """Group the rows of the given digests by their texts instead."""
    rows = marked.join(differing, "digest", "left_semi").select("id", "locator", "digest")
    texts = saved(rows.join(located.select("locator", "text"), "locator"), "texts")
    groups = texts.groupBy("text").agg(
        F.max(F.struct("id", "locator")).alias("holder"), F.count(F.lit(1)).alias("copies")
    )
    again = texts.join(groups, "text").select("digest", "id", "locator", "holder", "copies")
    return marked.join(differing, "digest", "left_anti").select(again.columns).union(again)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text and the size of its group."""
    marked = mark_copies(read_parquet(spark, folder, "documents"))
    return marked.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, each distinct text once, with all their columns."""
    documents = in_files(documents)
    kept = mark_copies(documents).where("kept").select(F.col("locator").alias("_kept_at"))
    located = documents.select("*", locator().alias("_lies_at"))
    return located.join(kept, F.col("_lies_at") == F.col("_kept_at"), "left_semi").drop("_lies_at")
