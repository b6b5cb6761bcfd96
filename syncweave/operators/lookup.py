"""Staging the id lookup for the xref merge.

The lookup carries ids as text.  Staging keeps the models the xref accepts,
drops rows without an id, enforces the declared column lengths (rows that
break them are quarantined, not truncated), adds the default columns, picks
one row per (model, id) and resolves each model's content type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.functions.keys import has_text_key, integer_key
from syncweave.operators.joins import broadcast_if_small
from syncweave.spec import MAX_ID_LENGTH, MAX_MODEL_LENGTH, XREF_MODELS


def keyed_lookup(lookup: DataFrame, models: tuple[str, ...] = XREF_MODELS) -> DataFrame:
    """Lookup rows of the accepted models that carry an id (null and '' dropped)."""
    return lookup.where(F.col("model").isin(*models) & has_text_key("id"))


def too_long(col_prefix: str = "") -> F.Column:
    return (
        (F.length(F.col(col_prefix + "id")) > MAX_ID_LENGTH)
        | (F.length(F.col(col_prefix + "salesforce_id")) > MAX_ID_LENGTH)
        | (F.length(F.col(col_prefix + "model")) > MAX_MODEL_LENGTH)
    )


def stage_lookup(lookup: DataFrame, models: tuple[str, ...] = XREF_MODELS) -> DataFrame:
    """Rows the merge may take, duplicates kept, with typed default columns."""
    return keyed_lookup(lookup, models).where(~too_long()).select(
        "id",
        "salesforce_id",
        "model",
        "lastmodifieddate",
        F.lit(0).cast("int").alias("content_type_id"),
        F.lit(0).cast("bigint").alias("sso_id"),
        F.lit(None).cast("string").alias("batch"),
    )


def content_types_by_model(content_types: DataFrame) -> DataFrame:
    """One row per model name: its content type id and how many types share it."""
    return content_types.groupBy("model").agg(
        F.min("id").alias("_type_id"), F.count(F.lit(1)).alias("_type_count")
    )


def lookup_rejects(lookup: DataFrame, content_types: DataFrame, models: tuple[str, ...] = XREF_MODELS) -> DataFrame:
    """One row per (rejected lookup row, reason).

    ``too_long`` and ``unknown_model`` keep a row out of the merge; ``bad_key``
    keeps it out of the organisation and domain updates only, as the xref
    takes ids as text.
    """
    keyed = keyed_lookup(lookup, models)
    known = broadcast_if_small(content_types.select("model").distinct())
    typed = keyed.join(known.withColumn("_known", F.lit(True)), "model", "left")
    reasons = [
        typed.where(too_long()).withColumn("reason", F.lit("too_long")),
        typed.where(F.col("_known").isNull()).withColumn("reason", F.lit("unknown_model")),
        typed.where(integer_key("id").isNull()).withColumn("reason", F.lit("bad_key")),
    ]
    return reduce(DataFrame.unionByName, reasons).select("model", "salesforce_id", "id", "reason")


def latest_per_key(
    staged: DataFrame, keys: tuple[str, ...] = ("model", "id"), carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per key: greatest lastmodifieddate, then greatest salesforce_id,
    with the columns of that row named in ``carry``.

    An aggregate, not a window, so a key shared by very many rows is folded
    map-side instead of landing whole in one task.
    """
    best = F.max(F.struct("lastmodifieddate", "salesforce_id", *carry)).alias("_best")
    return staged.groupBy(*keys).agg(best, F.count(F.lit(1)).alias("candidates")).select(
        *keys,
        F.col("_best.salesforce_id").alias("salesforce_id"),
        F.col("_best.lastmodifieddate").alias("lastmodifieddate"),
        "candidates",
        *(F.col(f"_best.{c}").alias(c) for c in carry),
    )


def resolve_content_type(deduped: DataFrame, content_types: DataFrame) -> DataFrame:
    """Add ``content_type_id`` by exact model name; 0 when no type has that name.

    Two content types sharing a model name the lookup uses fail the job.
    Adds ``type_found`` so callers can keep unknown models out of the merge.
    """
    types = broadcast_if_small(content_types_by_model(content_types))
    joined = deduped.join(types, "model", "left")
    type_id = (
        F.when(F.col("_type_count") > 1, F.raise_error(F.concat(F.lit("duplicate content type model: "), F.col("model"))))
        .otherwise(F.coalesce(F.col("_type_id"), F.lit(0)))
        .cast("int")
    )
    return joined.withColumn("content_type_id", type_id).withColumn(
        "type_found", F.col("_type_id").isNotNull()
    ).drop("_type_id", "_type_count")
