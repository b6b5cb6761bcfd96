"""Near-duplicates by bottom-k sketches of five-word shingles.

A document's sketch holds the smallest hash values of its shingles, all from
one hash function.  Documents are linked when their full shingle sets have a
Jaccard similarity of at least 0.75, and linked documents form components.

Documents with equal sets are one from the start.  The others meet in the
inverted lists of their retained values.  A pair that similar shares many
values, so each document is listed only under its rarest ones: passages that
half the corpus repeats bring nobody together.  In every list the members are
first compared with two of them, the same ones in as many lists as possible,
which joins large groups of copies without comparing all pairs; members still
apart after that are compared with each other.  A pair counts when the sketch of its union says so and the full sets
confirm it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.llm.common import WORD, lower_ascii, read_parquet, saved, whole_text
from syncweave.llm.components import components, merged
from syncweave.operators.joins import broadcast_if_small

WORDS = 5
SKETCH = 64
# Sets at least 0.75 alike share 28 of the 64 smallest values of their union but for one pair in a
# million (0.75 * 64 = 48 are expected).  Sets under 48 shingles only resemble sets that a sketch
# holds whole, and share at least 0.75 of their own.
SHARED = 28
WHOLE = 48
# Shingles of more documents than this are common.
COMMON = 100
# Numbers of 64 bits that mark which common shingles a document has.
MARKS = 16


def shingles(text: Column) -> Column:
    """The distinct shingles as 64-bit hashes: runs of five words, or all words if fewer."""
    words = F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0))
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - WORDS)
        run = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)]))
        few = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<long>"))
        return F.when(F.size(words) >= WORDS, F.array_distinct(run)).otherwise(few)

    return F.transform(F.array(hashes), runs)[0]


def sketches(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, whole, sketch); ``whole`` tells different sets apart."""
    sets = documents.select(F.col(key).alias("id"), F.sort_array(shingles(whole_text(text))).alias("shingles"))
    return sets.select(
        "id",
        F.size("shingles").cast("long").alias("n_shingles"),
        F.struct(F.xxhash64("shingles").alias("hash"), F.get("shingles", F.lit(0)).alias("least")).alias("whole"),
        F.slice("shingles", 1, SKETCH).alias("sketch"),
    )


def inverted_lists(sketched: DataFrame) -> DataFrame:
    """(value, id, n_shingles, weight): each document under the rarest values of its sketch.

    Two sketches of s values that share m of them also share one among the
    s - m + 1 rarest of either.  Values of a single document need no list but
    take up places.  ``weight`` is high for documents made of common values.
    """
    held = F.size("sketch")
    least = F.when(F.col("n_shingles") < WHOLE, F.ceil(held * 0.75)).otherwise(F.lit(SHARED))
    values = sketched.select("id", "n_shingles", held.alias("held"), (held - least + 1).alias("places"), F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    shared = values.join(counts, "value").groupBy("id", "n_shingles", "held", "places").agg(
        F.array_sort(F.collect_list(F.struct("documents", "value"))).alias("shared")
    )
    free = F.col("places") - (F.col("held") - F.size("shared"))
    weight = F.aggregate("shared", F.lit(0).cast("long"), lambda total, v: total + v["documents"])
    listed = shared.where(free > 0).select(
        "id", "n_shingles", weight.alias("weight"), F.explode(F.slice("shared", F.lit(1), free.cast("int"))).alias("v")
    )
    return listed.select("v.value", "id", "n_shingles", "weight")


def _alike_in_size(a: str, b: str) -> Column:
    return F.least(a, b) * 4 >= F.greatest(a, b) * 3


def _with_leaders(lists: DataFrame) -> DataFrame:
    """Pair the members of each list with its most common document and with the one of the least hash."""
    member = F.struct("id", "n_shingles")
    drawn = F.min(F.struct(F.xxhash64("id").alias("hash"), member.alias("of")))["of"]
    common = F.max(F.struct("weight", member.alias("of")))["of"]
    leaders = lists.groupBy("value").agg(F.array(drawn, common).alias("leaders"))
    pairs = lists.join(leaders.select("value", F.explode("leaders").alias("leader")), "value")
    pairs = pairs.where(_alike_in_size("n_shingles", "leader.n_shingles"))
    return pairs.select(F.col("id").alias("a"), F.col("leader.id").alias("b")).where("a != b").distinct()


def _mixed(lists: DataFrame, found: DataFrame) -> DataFrame:
    """The lists whose members are in several components, with each member's component."""
    lists = lists.join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    ends = lists.groupBy("value").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    return lists.join(ends.where("low < high").select("value"), "value", "left_semi")


def _shared_shingles(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """All shingles of the given documents that occur in several components, with how many documents hold them."""
    held = texts.join(broadcast_if_small(ids, 2_000_000), "id").withColumn("shingle", F.explode(shingles(F.col("text"))))
    held = saved(held.select("id", "component_id", "n_shingles", "shingle"), "listed-shingles")
    spread = held.groupBy("shingle").agg(
        F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.count(F.lit(1)).alias("documents")
    )
    return held.join(spread.where("low < high").select("shingle", "documents"), "shingle")


def _marks() -> Column:
    """One bit for each common shingle of a document, in ``MARKS`` numbers; several shingles may share a bit."""
    bit = F.when(F.col("documents") > COMMON, F.expr("shiftleft(1L, CAST(shingle & 63 AS INT))"))
    place = F.pmod(F.shiftright("shingle", 6), F.lit(MARKS))
    return F.array(*[F.coalesce(F.bit_or(F.when(place == i, bit)), F.lit(0)) for i in range(MARKS)])


def _most_in_common(x: str, y: str) -> Column:
    """The most common shingles that two documents can share.

    Each bit that only one has stands for a shingle that the other lacks.
    """
    both = [F.bit_count(F.col(f"{x}.marks")[i].bitwiseAND(F.col(f"{y}.marks")[i])) for i in range(MARKS)]
    return reduce(Column.__add__, both, F.least(f"{x}.unmarked", f"{y}.unmarked"))


def _still_apart(lists: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs of a list's members that are in different components and may be alike.

    Two alike documents share at least 3/7 of the sum of their shingles.  What
    each has of common shingles limits what they can share of those; the rest
    they must share in rare ones.  So pairs are found by their rare shingles,
    whose lists are short, and in the long lists only when common shingles
    alone can make them alike.  Documents that merely quote the same passage,
    or differ from the same original in different places, never meet.
    """
    mixed = saved(_mixed(lists, found), "mixed-lists")
    ids = saved(mixed.select("id", "component_id", "n_shingles").distinct(), "listed")
    shared = saved(_shared_shingles(ids, texts), "shared-shingles")
    common = F.count(F.when(F.col("documents") > COMMON, 1)).alias("common")
    members = shared.groupBy("id", "component_id", "n_shingles").agg(F.count(F.lit(1)).alias("shared"), common, _marks().alias("marks"))
    marked = F.aggregate("marks", F.lit(0).cast("long"), lambda total, bits: total + F.bit_count(bits))
    member = F.struct("id", "component_id", "n_shingles", (F.col("common") - marked).alias("unmarked"), "marks")
    members = saved(members.where("4 * shared >= 3 * n_shingles").select("id", member.alias("x")), "members")

    apart = (F.col("x.id") < F.col("y.id")) & (F.col("x.component_id") != F.col("y.component_id"))
    apart &= _alike_in_size("x.n_shingles", "y.n_shingles")
    in_common = _most_in_common("x", "y")
    needed = 3 * (F.col("x.n_shingles") + F.col("y.n_shingles"))

    def met(rows: DataFrame, by: str, of: DataFrame, condition: Column) -> DataFrame:
        listed = saved(rows.select("id", by).join(of, "id").select(by, "x"), "meeting")
        return listed.join(listed.withColumnRenamed("x", "y"), by).where(condition)

    by_rare = met(shared.where(F.col("documents") <= COMMON), "shingle", members, apart).groupBy("x", "y").agg(F.count(F.lit(1)).alias("rare"))
    by_rare = by_rare.where(7 * (F.col("rare") + in_common) >= needed)
    # A pair counts in the first list that holds both, not in each.
    listed = mixed.groupBy("id").agg(F.collect_set("value").alias("values"))
    with_lists = members.join(listed, "id").select("id", F.struct("x.*", "values").alias("x"))
    first = F.array_min(F.array_intersect("x.values", "y.values")) == F.col("value")
    by_common = met(mixed, "value", with_lists, apart & (7 * in_common >= needed) & first)
    ends = [F.col("x.id").alias("a"), F.col("y.id").alias("b")]
    return by_rare.select(*ends).union(by_common.select(*ends)).distinct()


def _likely(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """Pairs that may be alike by the sketch of their union, with the values they share there."""
    one, other = (sketched.select(F.col("id").alias(n), F.col("sketch").alias(f"of_{n}")) for n in ("a", "b"))
    united = F.slice(F.sort_array(F.array_union("of_a", "of_b")), 1, SKETCH)
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "of_a", "of_b", united.alias("united"))
    shared = F.size(F.array_intersect(F.array_intersect("united", "of_a"), F.col("of_b"))) / F.size("united")
    return joined.select("a", "b", shared.alias("likeness")).where(F.col("likeness") >= SHARED / SKETCH)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets are at least 0.75 alike."""
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    compared = saved(texts.join(broadcast_if_small(ids, 2_000_000), "id", "left_semi"), "compared-texts")
    one, other = (compared.select(F.col("id").alias(n), F.col("text").alias(f"of_{n}")) for n in ("a", "b"))
    sets = pairs.join(one, "a").join(other, "b").select("a", "b", shingles(F.col("of_a")).alias("x"), shingles(F.col("of_b")).alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    # |both| / |either| >= 0.75, in whole numbers
    return sets.where(7 * both >= 3 * (F.size("x") + F.size("y"))).select("a", "b")


def _links(sketched: DataFrame, texts: DataFrame) -> DataFrame:
    """Components of documents with different sets: (id, component_id)."""
    lists = saved(inverted_lists(sketched), "inverted-lists")

    def links(pairs: DataFrame) -> DataFrame:
        return saved(_confirmed(saved(_likely(pairs, sketched), "likely-pairs"), texts), "near-links")

    found = saved(components(links(_with_leaders(lists))), "components")
    more = links(_still_apart(lists, found, texts))
    return found if more.isEmpty() else saved(merged(found, more), "components")


def near_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    A document without words, or with a null text, has no shingles and is
    alone.  Rows that share an id are taken as one document.
    """
    sketched = saved(sketches(documents, key, text), "sketches")
    same = saved(
        sketched.where("n_shingles > 0").groupBy("whole", "n_shingles").agg(F.min("id").alias("first_id")), "equal-sets"
    )
    first = same.select(F.col("first_id").alias("id"))
    distinct = saved(sketched.join(first, "id", "left_semi").select("id", "n_shingles", "sketch").dropDuplicates(["id"]), "distinct-sets")
    texts = documents.select(F.col(key).alias("id"), whole_text(text).alias("text"))
    found = _links(distinct, texts).select(F.col("id").alias("first_id"), "component_id")
    groups = saved(same.join(found, "first_id", "left").select("whole", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id")), "groups")
    joined = sketched.select("id", "n_shingles", "whole").join(groups, ["whole", "n_shingles"], "left")
    return joined.select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component and whether it is the one that stays."""
    groups = near_groups(read_parquet(spark, folder, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def drop_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every component, with all its columns; documents without an id stay."""
    gone = near_groups(documents, key, text).where("id != component_id").select(F.col("id").alias("_gone"))
    return documents.join(gone, F.col(key) == F.col("_gone"), "left_anti")
