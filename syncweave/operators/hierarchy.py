"""Searches up a hierarchy stored as links from child to parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.operators.joins import skew_aware_join
from syncweave.session import reliable_checkpoint


def nearest_value(nodes: DataFrame) -> DataFrame:
    """The value of each node, or else of its nearest ancestor that has one.

    ``nodes`` holds one row (id, parent, value) per id; ids are not null.
    Returns (id, value, source_id, levels) for the ids whose search ends at a
    value, ``levels`` being the parents climbed.  A search that meets a null or
    unknown parent, or comes back to a node, finds nothing.

    Every open search keeps how far it has come, and each round lets it
    continue from where the search at that place has come to.  That doubles
    the distance, so the rounds grow with the logarithm of the depth.  As long
    as a search can still end, each round ends one; when none does, those left
    run in circles.
    """
    start = nodes.select("id", "value", F.when(F.col("value").isNull(), F.col("parent")).otherwise(F.col("id")).alias("at"))
    found = reliable_checkpoint(
        start.where("value IS NOT NULL").select("id", "value", F.col("id").alias("source_id"), F.lit(0).alias("levels"))
    )
    searches = reliable_checkpoint(start.where("value IS NULL AND at IS NOT NULL").select("id", "at", F.lit(1).alias("levels")))
    left = searches.count()
    while left:
        places = found.select(F.col("id").alias("_place"), "value", F.col("source_id").alias("_next"), F.col("levels").alias("_further"))
        places = places.unionByName(
            searches.select(F.col("id").alias("_place"), F.col("at").alias("_next"), F.col("levels").alias("_further")),
            allowMissingColumns=True,
        )
        moved = skew_aware_join(searches, places, "at", "_place", "inner").select(
            "id", "value", F.col("_next").alias("at"), (F.col("levels") + F.col("_further")).alias("levels")
        )
        moved = reliable_checkpoint(moved)
        found = found.unionByName(moved.where("value IS NOT NULL").withColumnRenamed("at", "source_id"))
        searches = moved.where("value IS NULL").drop("value")
        before, left = left, searches.count()
        if left == before:
            break
    return found
