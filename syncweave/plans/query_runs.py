"""Landed query runs as a source: pages followed, records landed, runs admitted.

A run counts as a whole or not at all: it is complete when its page chain
meets no error reply, ends at a page that says it is the last, and holds as
many records as its first page promises.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.functions.timefmt import epoch_text
from syncweave.operators import page_chain as pc
from syncweave.session import new_workspace, reliable_checkpoint
from syncweave.sources.files import write_json_folders
from syncweave.sources.store import RunStatsStore


@dataclass
class QueryRuns:
    """Summaries of all runs, and the records that landed: the fields of a
    record, ``entity``, ``run_start`` and the ``page`` number."""

    summaries: DataFrame
    records: DataFrame

    def problem(self) -> F.Column:
        """Why a run of ``summaries`` is not complete; null if it is."""
        return (
            F.when(F.col("has_error"), F.coalesce("error_code", F.lit("error reply")))
            .when(~F.col("complete"), "chain breaks off")
            .when(~F.col("reached").eqNullSafe(F.col("total_size")), "records missing")
        )


def land_query_runs(replies: DataFrame, path: str, stats: RunStatsStore) -> QueryRuns:
    """Follow every run's page chain, and land its records as numbered JSON pages.

    Each page up to the first error reply lands as one file; a page without
    records lands none.  The totalSize of each run's first page is recorded as
    the run's statistics.
    """
    spark = replies.sparkSession
    # Parse the replies once; each later step reads only the fields it needs.
    parsed = new_workspace(spark, "parsed-replies")
    pc.landed_pages(replies).write.parquet(parsed)
    pages = spark.read.parquet(parsed)
    reached = pages.join(reliable_checkpoint(pc.chain_positions(pages)), pc.RUN + ["file_key"])
    summaries = reliable_checkpoint(pc.run_summaries(pages, reached))
    stats.write(
        summaries.where("total_size IS NOT NULL").select(
            "entity", epoch_text("run_start").alias("as_at_datetime"), F.col("total_size").alias("records")
        )
    )
    # The chain ends at an error, so every page that is none comes before it.
    number = F.lpad((F.col("position") + 1).cast("string"), 6, "0").alias("page")
    results = reached.where(~F.col("is_error")).select(*pc.RUN, number, F.col("page.records").alias("records"))
    # Pages are folders entity=<entity>/run=<start in microseconds>/page=<number>.
    write_json_folders(results.select("entity", F.unix_micros("run_start").alias("run"), "page", "records"), "records", path)
    records = results.select(*pc.RUN, "page", F.explode("records").alias("r"))
    return QueryRuns(summaries, records.select("r.*", *pc.RUN, "page"))
