"""Bringing an xref back to one row per application object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.functions.keys import canonical_key
from syncweave.operators.joins import broadcast_if_small

NO_OBJECT, DUPLICATE = "no_object", "duplicate"


def repair_xref(xref: DataFrame, content_types: DataFrame, objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The xref with one row per existing object, and the rows that it loses.

    ``objects`` holds (model, id) of the application's objects.  Object ids
    become canonical decimal text.  Rows of a model in ``objects`` whose object
    is not among them go (``no_object``), and so do all but one of the rows
    that share an object and content type (``duplicate``): the smallest id with
    a salesforce_id stays, or else the smallest id.  Rows that stay have
    ``merged``, how many shared their object; lost ones keep their object_id as
    it was and have a ``reason``.
    """
    models = broadcast_if_small(objects.select("model").distinct())
    checked = broadcast_if_small(content_types.select(F.col("id").alias("content_type_id"), "model").join(models, "model"))
    rows = xref.withColumn("_key", canonical_key("object_id")).join(checked, "content_type_id", "left")
    known = objects.select("model", F.col("id").cast("string").alias("_key"), F.lit(True).alias("_known")).distinct()
    rows = rows.join(known, ["model", "_key"], "left")
    is_lost = F.col("model").isNotNull() & F.col("_known").isNull()

    present = rows.where(~is_lost)
    row = F.struct(F.col("salesforce_id").isNull().alias("unlinked"), "id", "salesforce_id", "batch")
    kept = present.groupBy("_key", "content_type_id").agg(F.min(row).alias("row"), F.count(F.lit(1)).alias("merged"))
    kept = kept.select("row.id", F.col("_key").alias("object_id"), "content_type_id", "row.salesforce_id", "row.batch", "merged")

    lost = rows.where(is_lost).withColumn("reason", F.lit(NO_OBJECT))
    copies = present.join(kept.where("merged > 1").select(F.col("object_id").alias("_key"), "content_type_id", F.col("id").alias("_kept")), ["_key", "content_type_id"])
    lost = lost.unionByName(copies.where("id != _kept").withColumn("reason", F.lit(DUPLICATE)).drop("_kept"))
    return kept, lost.select(*xref.columns, "reason")
