"""Following the page chains of landed query runs.

A run is the set of landed files sharing an entity and the run start named
in their keys.  Its first page is the file fetched from a ``/query?`` URL;
each result page that is not done names the next page's request URL.  The
chain is followed with pointer doubling over predecessor links: after round
k every page knows its ancestor 2^k steps back, so a chain of n pages is
resolved in about log2(n) rounds of one join each, with every round's state
checkpointed.  No run is ever gathered into one task or onto the driver, and
page bodies stay out of the iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.functions import pages as pg
from syncweave.session import reliable_checkpoint

RUN = ["entity", "run_start"]


def landed_pages(raw: DataFrame) -> DataFrame:
    """Landed files, one row per (entity, file_key) - the earliest fetch -
    with their run, parsed body and chain fields."""
    earliest = raw.groupBy("entity", "file_key").agg(
        F.min(F.struct("fetched_at", "request_url", "http_status", "body")).alias("_f")
    )
    files = earliest.select("entity", "file_key", "_f.*")
    page = pg.result_page("body")
    error = pg.error_reply("body")
    is_error = pg.is_array_body("body") | (F.col("http_status") != 200) | page.isNull()
    return files.select(
        "entity",
        pg.run_start("file_key").alias("run_start"),
        "file_key",
        "request_url",
        "fetched_at",
        "http_status",
        is_error.alias("is_error"),
        page.alias("page"),
        F.get(error, F.lit(0)).alias("first_error"),
    )


def _nodes(pages: DataFrame) -> DataFrame:
    return pages.select(
        *RUN,
        "file_key",
        "request_url",
        "fetched_at",
        "is_error",
        F.coalesce(F.col("page.done"), F.lit(False)).alias("done"),
        F.col("page.nextRecordsUrl").alias("next_url"),
    )


def chain_positions(pages: DataFrame) -> DataFrame:
    """Pages reached along each run's chain, with their position (0 for the
    first page).  Columns: entity, run_start, file_key, position."""
    nodes = _nodes(pages).where(F.col("run_start").isNotNull())
    # The file a request URL leads to: the earliest fetch if several share it.
    targets = nodes.groupBy(*RUN, "request_url").agg(F.min(F.struct("fetched_at", "file_key")).alias("_t")).select(
        *RUN, "request_url", F.col("_t.file_key").alias("file_key")
    )
    links = nodes.where(~F.col("is_error") & ~F.col("done") & F.col("next_url").isNotNull()).select(
        *RUN, F.col("next_url").alias("request_url"), F.col("file_key").alias("pred"), F.col("fetched_at").alias("_pf")
    )
    preds = targets.join(links, RUN + ["request_url"], "inner").groupBy(*RUN, "file_key").agg(
        F.min(F.struct("_pf", "pred")).alias("_p")
    ).select(*RUN, "file_key", F.col("_p.pred").alias("pred"))
    state = nodes.select(*RUN, "file_key").join(preds, RUN + ["file_key"], "left").select(
        *RUN,
        "file_key",
        F.coalesce(F.col("pred"), F.col("file_key")).alias("anc"),
        F.when(F.col("pred").isNull(), 0).otherwise(1).alias("dist"),
    )
    # The initial links reach one step back and round k doubles the reach, so
    # k rounds cover any chain of up to 2^k + 1 pages.
    largest = nodes.groupBy(*RUN).count().agg(F.max("count")).first()[0] or 0
    rounds = math.ceil(math.log2(largest - 1)) if largest > 2 else 0
    state = reliable_checkpoint(state)
    for _ in range(rounds):
        hop = state.select(*RUN, F.col("file_key").alias("anc"), F.col("anc").alias("_anc2"), F.col("dist").alias("_d2"))
        state = reliable_checkpoint(
            state.join(hop, RUN + ["anc"], "left").select(
                *RUN,
                "file_key",
                F.coalesce(F.col("_anc2"), F.col("anc")).alias("anc"),
                (F.col("dist") + F.coalesce(F.col("_d2"), F.lit(0))).alias("dist"),
            )
        )
    starts = nodes.where(F.col("request_url").contains("/query?")).groupBy(*RUN).agg(
        F.min(F.struct("fetched_at", "file_key")).alias("_s")
    ).select(*RUN, F.col("_s.file_key").alias("anc"))
    return state.join(starts, RUN + ["anc"], "inner").select(*RUN, "file_key", F.col("dist").alias("position"))


def reached_pages(pages: DataFrame) -> DataFrame:
    """The parsed pages on each run's chain, with their position."""
    return pages.join(chain_positions(pages), RUN + ["file_key"], "inner")


def run_summaries(pages: DataFrame, reached: DataFrame | None = None) -> DataFrame:
    """Per run with a first page: pages reached, records on them, the first
    page's totalSize, whether the chain ends at a done page, the first error
    met, and the number of distinct record Ids reached.  ``reached`` are the
    pages on the chains, if already known."""
    reached = reached_pages(pages) if reached is None else reached
    per_run = reached.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(F.size(F.coalesce(F.col("page.records"), F.array()))), F.lit(0)).cast("bigint").alias("reached"),
        F.min(F.struct("position", F.col("page.totalSize").alias("total"), "is_error")).alias("_first"),
        F.max(F.struct("position", "is_error", F.col("page.done").alias("done"))).alias("_last"),
        F.min(F.when(F.col("is_error"), F.struct("position", F.col("first_error.errorCode").alias("code")))).alias("_err"),
    )
    # Distinct (run, Id) pairs first, then a count per run: a run with very
    # many records is spread over the pair shuffle instead of one task.
    ids = (
        reached.where(~F.col("is_error"))
        .select(*RUN, F.explode(F.col("page.records.Id")).alias("Id"))
        .where(F.col("Id").isNotNull())
        .distinct()
        .groupBy(*RUN)
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return per_run.join(ids, RUN, "left").select(
        *RUN,
        "pages",
        "reached",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.when(~F.col("_first.is_error"), F.col("_first.total")).alias("total_size"),
        (~F.col("_first.is_error")).alias("first_is_result"),
        (~F.col("_last.is_error") & F.coalesce(F.col("_last.done"), F.lit(False))).alias("complete"),
        F.col("_err.code").alias("error_code"),
        F.col("_err").isNotNull().alias("has_error"),
    )
