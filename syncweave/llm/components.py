"""Connected components of links between ids, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b); the smallest id names a component.

    Each round hooks every id's neighbours to the smallest id among them, first
    the larger neighbours and then the smaller ones, until nothing changes.
    The number of rounds grows with the logarithm of the longest chain, and no
    id's neighbours are ever gathered in one place.
    """
    down = saved(_downward(links.select("a", "b")), "links")
    while True:
        both = down.union(down.select("b", "a"))
        larger = _hooked(both, both.where("b > a"))
        after = saved(_hooked(larger, larger), "links")
        if _digest(after) == _digest(down):
            roots = down.select(F.col("b").alias("id")).distinct()
            return down.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                roots.select("id", F.col("id").alias("component_id"))
            )
        down = after


def _digest(links: DataFrame) -> tuple:
    """How many links there are, and a hash of them in any order."""
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())


def merged(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``found`` (id, component_id) after further ``links`` (a, b) between any ids.

    Only the links between different components are followed.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    alone = ends.join(found, "id", "left_anti").select("id", F.col("id").alias("component_id"))
    known = saved(found.select("id", "component_id").union(alone), "known-components")
    one, other = (known.select(F.col("id").alias(end), F.col("component_id").alias(f"in_{end}")) for end in ("a", "b"))
    between = links.join(one, "a").join(other, "b").select(F.col("in_a").alias("a"), F.col("in_b").alias("b"))
    joined = components(between).select(F.col("id").alias("component_id"), F.col("component_id").alias("least"))
    return known.join(joined, "component_id", "left").select("id", F.coalesce("least", "component_id").alias("component_id"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger id to the smaller."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.where("a != b").distinct()


def _hooked(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the ``moved`` neighbours of each id, and the id itself, to its smallest neighbour."""
    least = neighbours.groupBy(F.col("a").alias("at")).agg(F.least(F.min("b"), F.min("a")).alias("least"))
    hooked = moved.join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(hooked.union(least.select("at", "least")))
