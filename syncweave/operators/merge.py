"""Keyed merges that return a table's next state.

Parquet targets cannot be updated in place, so every merge is a join that
yields the whole next state; the caller writes it as a new snapshot.  Each
change side must already hold one row per key (``latest_per_key``), so a
join never duplicates a target row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.functions.keys import integer_key
from syncweave.operators.joins import broadcast_if_small
from syncweave.operators.lookup import latest_per_key
from syncweave.session import reliable_checkpoint


def winners_by_integer_key(changes: DataFrame, key_col: str = "id") -> DataFrame:
    """Change rows keyed by their integer key, one row per key.

    Rows whose key is not decimal digits within bigint range never match.
    The latest change per key wins (greatest lastmodifieddate, then greatest
    salesforce_id).
    """
    keyed = changes.withColumn("key_value", integer_key(key_col)).where(F.col("key_value").isNotNull())
    return latest_per_key(keyed, keys=("key_value",))


def winners_for(target: DataFrame, changes: DataFrame, join_fields: list[str], update_fields: list[str]) -> DataFrame:
    """The change that each key of ``target`` takes, with the update fields.

    Landed keys are text; those of whole-number columns count as integer
    keys.  They are returned as ``_key_<field>``.  The latest change wins, as
    in ``winners_by_integer_key``.
    """
    kinds = dict(target.dtypes)
    keys = {f"_key_{f}": integer_key(f) if kinds[f] in ("int", "bigint") else F.col(f) for f in join_fields}
    keyed = changes.withColumns(keys).dropna(subset=list(keys))
    carry = tuple(f for f in update_fields if f != "salesforce_id")
    return latest_per_key(keyed, tuple(keys), carry).select(*keys, *update_fields)


def update_by_key(
    target: DataFrame,
    changes: DataFrame,
    join_fields: dict[str, str],
    update_fields: dict[str, str],
) -> DataFrame:
    """Overwrite ``update_fields`` of target rows matching a change on every key.

    ``join_fields`` maps target key columns to change columns, and
    ``update_fields`` maps target columns to the change columns that replace
    them.  A null key matches nothing; a null new value does overwrite.
    Never inserts or deletes.  Adds ``matched``.
    """
    src_cols = [F.col(c).alias(f"_k_{t}") for t, c in join_fields.items()]
    src_cols += [F.col(c).alias(f"_u_{t}") for t, c in update_fields.items()]
    src = changes.select(*src_cols, F.lit(True).alias("_matched"))
    cond = None
    for t in join_fields:
        part = F.col(t) == F.col(f"_k_{t}")
        cond = part if cond is None else cond & part
    joined = target.join(src, cond, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = [
        F.when(matched, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in update_fields else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out, matched.alias("matched"))


def null_columns(target: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Clear ``columns`` on every target row (opt-in, full refresh only)."""
    types = dict(target.dtypes)
    return target.withColumns({c: F.lit(None).cast(types[c]) for c in columns if c in types})


def insert_unkeyed(
    target: DataFrame,
    changes: DataFrame,
    join_fields: tuple[str, ...],
    update_fields: tuple[str, ...],
    dedupe_on: str = "salesforce_id",
) -> DataFrame:
    """Change rows whose join keys are all null (or ''), as rows to append.

    Only the join and update columns are carried.  Rows whose ``dedupe_on``
    value the target already holds are skipped, so a rerun adds nothing.
    """
    kinds = dict(changes.dtypes)
    all_null = None
    for k in join_fields:
        part = F.col(k).isNull()
        if kinds.get(k) == "string":
            part = part | (F.col(k) == "")
        all_null = part if all_null is None else all_null & part
    candidates = changes.where(all_null)
    present = target.select(F.col(dedupe_on).alias("_present")).where(F.col("_present").isNotNull()).distinct()
    fresh = candidates.join(present, F.col(dedupe_on) == F.col("_present"), "left_anti")
    types = dict(target.dtypes)
    return fresh.select(
        *[F.lit(None).cast(types.get(k, "string")).alias(k) for k in join_fields],
        *[F.col(u).cast(types.get(u, "string")).alias(u) for u in update_fields],
    )


def _lookup_side(typed: DataFrame) -> DataFrame:
    return typed.select(
        F.col("model").alias("_l_model_src"),
        F.col("id").alias("_l_object_id"),
        F.col("content_type_id").alias("_l_content_type_id"),
        F.col("salesforce_id").alias("_l_salesforce_id"),
        F.lit(True).alias("_l"),
    )


def _natural_key_match() -> F.Column:
    return (F.col("object_id") == F.col("_l_object_id")) & (
        F.col("content_type_id") == F.col("_l_content_type_id")
    )


def match_existing(typed: DataFrame, xref: DataFrame) -> DataFrame:
    """Each typed lookup row with the id of every xref row sharing its natural
    key, or one row with ``sso_id`` null when none does (an id of 0 is a real
    match)."""
    x = xref.select(
        F.col("id").alias("sso_id"),
        F.col("object_id").alias("_x_object_id"),
        F.col("content_type_id").alias("_x_content_type_id"),
    )
    cond = (F.col("id") == F.col("_x_object_id")) & (F.col("content_type_id") == F.col("_x_content_type_id"))
    return typed.join(x, cond, "left").drop("_x_object_id", "_x_content_type_id")


def xref_updates(typed: DataFrame, xref: DataFrame) -> DataFrame:
    """Xref rows whose natural key a lookup row has, with the new salesforce_id.

    All xref rows sharing the pair are updated; ``batch`` is left alone.
    """
    joined = xref.join(_lookup_side(typed), _natural_key_match(), "inner")
    return joined.select(
        "id",
        "object_id",
        "content_type_id",
        F.col("salesforce_id").alias("salesforce_id_before"),
        F.col("_l_salesforce_id").alias("salesforce_id"),
        "batch",
        (~F.col("salesforce_id").eqNullSafe(F.col("_l_salesforce_id"))).alias("changed"),
    )


def xref_inserts(typed: DataFrame, xref: DataFrame) -> DataFrame:
    """Lookup rows matching no xref row, as new xref rows (batch null)."""
    existing = xref.select(
        F.col("object_id").alias("_x_object_id"), F.col("content_type_id").alias("_x_content_type_id")
    )
    cond = (F.col("id") == F.col("_x_object_id")) & (F.col("content_type_id") == F.col("_x_content_type_id"))
    fresh = typed.join(existing, cond, "left_anti")
    return fresh.select(
        F.col("id").alias("object_id"),
        F.col("content_type_id").cast("int").alias("content_type_id"),
        "salesforce_id",
        F.lit(None).cast("string").alias("batch"),
    )


def xref_upsert(typed: DataFrame, xref: DataFrame, content_types: DataFrame | None = None) -> DataFrame:
    """The whole xref merge as one full outer join on the natural key.

    Every resulting row is marked ``update`` (salesforce_id taken from the
    lookup, id and batch kept, even when unchanged), ``keep`` or ``insert``
    (id left null for the sink, batch null).

    Given ``content_types``, each xref row is first tagged with its model
    (a broadcast of the checked-small type table) and the join runs on
    (model, object_id).  That is the same match - a lookup row's type is its
    model's one content type - but the lookup side is then already
    partitioned by its deduplication key, so only the xref is shuffled.
    """
    x = xref.withColumn("_x", F.lit(True))
    side = _lookup_side(typed)
    if content_types is None:
        joined = x.join(side, _natural_key_match(), "full_outer")
    else:
        models = broadcast_if_small(
            content_types.select(F.col("id").alias("_x_content_type_id"), F.col("model").alias("_x_model"))
        )
        tagged = x.join(models, F.col("content_type_id") == F.col("_x_content_type_id"), "left")
        side = side.withColumn("_l_model", F.col("_l_model_src"))
        cond = (F.col("_x_model") == F.col("_l_model")) & (F.col("object_id") == F.col("_l_object_id"))
        joined = tagged.join(side, cond, "full_outer")
    in_x = F.col("_x").isNotNull()
    in_l = F.col("_l").isNotNull()
    return joined.select(
        F.col("id"),
        F.when(in_x, F.col("object_id")).otherwise(F.col("_l_object_id")).alias("object_id"),
        F.when(in_x, F.col("content_type_id")).otherwise(F.col("_l_content_type_id")).cast("int").alias("content_type_id"),
        F.when(in_l, F.col("_l_salesforce_id")).otherwise(F.col("salesforce_id")).alias("salesforce_id"),
        F.col("batch"),
        F.when(in_x & in_l, F.lit("update")).when(in_x, F.lit("keep")).otherwise(F.lit("insert")).alias("action"),
    )


# monotonically_increasing_id keeps the row number within a partition in its
# lower 33 bits.
_LOCAL_BITS = (1 << 33) - 1


def assign_dense_ids(rows: DataFrame, order_cols: list[str], start: int, id_col: str = "id") -> DataFrame:
    """Number ``rows`` ``start + 1 .. start + n`` in ``order_cols`` order.

    Range-partitions and sorts the rows, fixes that layout with a reliable
    checkpoint (range bounds are sampled, so a recomputation could move
    rows), counts each partition, and adds each partition's offset to the
    row's position in it.  No single-partition window is involved; only one
    count per partition reaches the driver.
    """
    ranged = rows.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = reliable_checkpoint(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    )
    counts = {r["_pid"]: r["n"] for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return tagged.drop("_pid", "_pos").withColumn(id_col, F.lit(None).cast("bigint"))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    new_id = F.lit(start).cast("bigint") + offset + F.col("_pos").bitwiseAND(F.lit(_LOCAL_BITS)) + 1
    return tagged.withColumn(id_col, new_id).drop("_pid", "_pos")
