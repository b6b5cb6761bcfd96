"""Counts and reconciliation checks of a sync run.

All counts are aggregates with a map-side partial step, computed from the
same plans the merge writes, so a report never needs the data on the
driver; no distinct aggregation is used, so no group is ever gathered whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave.functions.keys import integer_key
from syncweave.operators.lookup import too_long
from syncweave.operators.merge import winners_by_integer_key


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def run_counts(change_sets: dict[str, DataFrame], as_at_text: Column) -> DataFrame:
    """Rows extracted per entity, before any key filtering; 0 for no changes.

    One global count per entity, unioned: a grouped count would drop an
    entity without rows.
    """
    parts = [
        cs.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(entity).alias("entity"), "records", as_at_text.alias("as_at_datetime")
        )
        for entity, cs in change_sets.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def update_counts(target_name: str, changes: DataFrame, target: DataFrame) -> DataFrame:
    """Change rows, keyed rows, matched target rows and actually changed rows."""
    sizes = changes.agg(
        F.count(F.lit(1)).alias("change_rows"), _count_if(integer_key("id").isNotNull()).alias("keyed")
    ).withColumn("target", F.lit(target_name))
    winners = winners_by_integer_key(changes).select(
        F.col("key_value"), F.col("salesforce_id").alias("_incoming")
    )
    hits = target.join(winners, F.col("id") == F.col("key_value"), "inner").agg(
        F.count(F.lit(1)).alias("matched"),
        _count_if(~F.col("salesforce_id").eqNullSafe(F.col("_incoming"))).alias("changed"),
    ).withColumn("target", F.lit(target_name))
    return sizes.join(hits, "target").select("target", "change_rows", "keyed", "matched", "changed")


def target_drift(target_name: str, changes: DataFrame, target: DataFrame) -> DataFrame:
    """Target rows whose stored salesforce_id differs from what the key update
    would set (a null stored value differs)."""
    winners = winners_by_integer_key(changes).select(
        F.col("key_value"), F.col("salesforce_id").alias("incoming")
    )
    return (
        target.join(winners, F.col("id") == F.col("key_value"), "inner")
        .where(~F.col("salesforce_id").eqNullSafe(F.col("incoming")))
        .select(F.lit(target_name).alias("target"), "id", F.col("salesforce_id").alias("stored"), "incoming")
    )


def _check(name: str, frame: DataFrame, expected: Column, actual: Column) -> DataFrame:
    return frame.agg(expected.alias("expected"), actual.alias("actual")).select(
        F.lit(name).alias("check_name"), "expected", "actual"
    )


def reconcile_counts(
    keyed: DataFrame, typed_staged: DataFrame, matches: DataFrame, written: dict[str, int] | None = None
) -> DataFrame:
    """Expected against actual counts of one xref merge.

    ``keyed`` holds the lookup rows of accepted models with an id,
    ``typed_staged`` the staged rows (length-checked) with ``type_found``,
    ``matches`` the deduplicated rows with ``sso_id`` per matching xref row
    and ``type_found``.  ``written`` holds the rows that the merge's write
    reported as ``updated`` and ``inserted``; without it, the planned ones
    count as actual.  Failed checks are reported with ``ok`` false.
    """
    # One row per deduplicated lookup row with the number of xref rows it
    # matched: plain counts, no distinct aggregation over a hot group.
    per_row = matches.groupBy("model", "id").agg(
        F.count("sso_id").alias("_k"), F.max(F.col("type_found").cast("int")).alias("_t")
    )
    merge = per_row.agg(
        _count_if(F.col("_k") > 0).alias("updated_expected"),
        F.coalesce(F.sum(F.when(F.col("_t") == 1, F.col("_k"))), F.lit(0)).cast("bigint").alias("updated_actual"),
        _count_if(F.col("_k") == 0).alias("inserted_expected"),
        _count_if((F.col("_k") == 0) & (F.col("_t") == 1)).alias("inserted_actual"),
    ).withColumns({f"{name}_actual": F.lit(rows).cast("bigint") for name, rows in (written or {}).items()}).select(
        F.inline(
            F.array(
                F.struct(F.lit("updated").alias("check_name"), F.col("updated_expected").alias("expected"), F.col("updated_actual").alias("actual")),
                F.struct(F.lit("inserted").alias("check_name"), F.col("inserted_expected").alias("expected"), F.col("inserted_actual").alias("actual")),
            )
        )
    )
    checks = [
        _check("staged", keyed, F.count(F.lit(1)), _count_if(~too_long())),
        _check("content_typed", typed_staged, F.count(F.lit(1)), _count_if(F.col("type_found"))),
        merge,
    ]
    out = reduce(DataFrame.unionByName, checks)
    return out.select(
        "check_name",
        F.col("expected").cast("bigint").alias("expected"),
        F.col("actual").cast("bigint").alias("actual"),
        (F.col("expected") == F.col("actual")).alias("ok"),
    )
