"""Mix the documents of several sources so that each reaches its target weight.

The words of every source are summed, a target is set for each source, and the
quotient says how often its documents are repeated: as many whole copies as
the quotient has ones, and one more with a probability equal to its fraction.
The draw hashes the document's id with a seed, so a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncweave.llm.common import WORD, read_parquet, saved, whole_text

WEIGHTS = (1, 2, 3)
# No source gives more than this many times its own words.
MOST_REPEATS = 3
SEED = 20_240_229


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from one row per document with its size.

    Sources in the order of their names, null last, weigh 1, 2, 3, 1, ... and
    share the words of all.  A source's target stops at three times its size;
    what it can't take is shared out again by weight.  That ends with one
    level: every source gets ``level * weight`` or its limit, whichever is
    less.  Sources reach their limits in the order of limit to weight, so
    running sums in that order give the level.  The windows run over one row
    per source, not over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighed = totals.select(
        "*",
        weights[(F.row_number().over(named) - 1) % len(WEIGHTS)].alias("weight"),
        (F.col("source_size") * float(MOST_REPEATS)).alias("limit"),
    )
    everything = Window.partitionBy(F.lit(0))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if exactly the sources before this one have reached their limits.
    open_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    levelled = weighed.withColumn("level", open_words / F.sum("weight").over(onward))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    level = F.coalesce(F.max(fits).over(everything), F.lit(float("inf")))
    return levelled.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def copies_taken(key: Column, rate: Column, seed: int = SEED) -> Column:
    """floor(rate) copies and one more with the fraction's probability."""
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def with_copies(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add source_size, target and copies to rows of (id, source, ...).

    The targets are saved, so the planner sees how small they are and sends
    them to the rows.  Rows that share an id are drawn alike.  A source without
    words has the target 0 and gives nothing.
    """
    targets = saved(source_targets(sizes).withColumnRenamed("source", "of_source"), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    joined = rows.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    return joined.withColumn("copies", copies_taken(F.col("id"), rate))


def document_sizes(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(id, source, size): the words of every document, none in a null text."""
    return documents.select(
        F.col(key).alias("id"), F.col(source).alias("source"), word_count(whole_text(text)).alias("size")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, in words, repeats counted."""
    sizes = saved(document_sizes(read_parquet(spark, folder, "documents")), "sizes")
    return with_copies(sizes, sizes).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def mix_sources(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed documents: every row as often as the mix takes it, columns unchanged."""
    whole = F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document")
    rows = documents.select(F.col(key).alias("id"), F.col(source).alias("source"), whole)
    mixed = with_copies(rows, document_sizes(documents, key, text, source))
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.select("document", repeated).select("document.*")
