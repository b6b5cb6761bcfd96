"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Every paragraph is hashed to a wide vector of whole numbers, and a document's
fingerprint is the sum of its paragraphs' vectors modulo powers of two.  The
order of paragraphs does not matter, and a paragraph is put in or taken out by
adding or subtracting its vector, without the rest of the text.

The first numbers sum hashes of whole paragraphs and tell texts apart.  The
others count, for each of 62 bits, the words whose hash (taken with the next
word's) has that bit set; from them the likeness of two texts is estimated, to
within about 0.13.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncweave.llm.common import WORD, read_parquet, whole_text

MODULUS_BITS = 62
EXACT = 4
# Two counters of 31 bits lie in each number, enough for as many words as an array can hold.
COUNTER_BITS, COUNTERS = 31, 2
# Rows per range of ids when documents are put in order.
ROWS_IN_RANGE = 5000

def _wrapped(total: Column) -> Column:
    return total.bitwiseAND(F.lit((1 << MODULUS_BITS) - 1))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as an array of numbers below 2**62: (exact sums, counters, words)."""
    nothing = F.lit(0).cast("long")
    ones = F.lit(sum(1 << (COUNTER_BITS * i) for i in range(COUNTERS)))

    def word_hashes(paragraph: Column) -> Column:
        words = F.array(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0)))
        return F.transform(words, lambda w: F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1))))[0]

    def summed(parts: Column) -> Column:
        def exact(seed: int) -> Column:
            return F.aggregate(
                parts["paragraphs"], nothing, lambda total, p: _wrapped(total + _wrapped(F.xxhash64(F.lit(seed), p)))
            )

        def count(place: Column) -> Column:
            def with_bits(total: Column, word: Column) -> Column:
                return _wrapped(total + F.call_function("shiftrightunsigned", word, place).bitwiseAND(ones))

            return F.aggregate(parts["words"], nothing, with_bits)

        counters = F.transform(F.sequence(F.lit(0), F.lit(COUNTER_BITS - 1)), count)
        return F.concat(F.array(*map(exact, range(EXACT))), counters, F.array(F.size(parts["words"]).cast("long")))

    paragraphs = F.filter(F.split(text, "\n"), lambda p: p != "")
    parts = F.struct(paragraphs.alias("paragraphs"), F.flatten(F.transform(paragraphs, word_hashes)).alias("words"))
    return F.transform(F.array(parts), summed)[0]


def add(one: Column, other: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.zip_with(one, other, lambda a, b: _wrapped(a + b))


def remove(whole: Column, part: Column) -> Column:
    """The fingerprint of a text without the paragraphs of a part of it."""
    return F.zip_with(whole, part, lambda a, b: _wrapped(a - b))


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1: the cosine of the words' bit counts, 1 for equal fingerprints."""

    def signed(print_: Column) -> Column:
        # How far each bit is from being set in half of the words.
        words = F.element_at(print_, -1)
        counters = F.slice(print_, EXACT + 1, COUNTER_BITS)
        mask = F.lit((1 << COUNTER_BITS) - 1)

        def balance(at: int) -> Column:
            def one(number: Column) -> Column:
                set_bits = F.shiftrightunsigned(number, COUNTER_BITS * at).bitwiseAND(mask)
                return (set_bits * 2 - words).cast("double")

            return F.transform(counters, one)

        return F.concat(*map(balance, range(COUNTERS)))

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    def cosine(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.greatest(F.lit(0.0), F.try_divide(product(a, b), F.sqrt(product(a, a) * product(b, b))))

    measured = F.transform(F.array(F.struct(signed(one).alias("a"), signed(other).alias("b"))), cosine)[0]
    return F.when(one == other, F.lit(1.0)).otherwise(F.least(F.coalesce(measured, F.lit(0.0)), F.lit(1.0)))


def as_text(print_: Column) -> Column:
    return F.array_join(F.transform(print_, lambda n: F.lpad(F.hex(n), 16, "0")), "")


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next``, the given columns of the row with the next smaller key; the first row follows the last.

    The keys are cut into ranges of a few thousand rows, each with its own
    window.  Every range starts with a key that is known, and the row that has
    it also stands as a guest at the end of the range before.  Rows with equal
    keys follow each other in the order of their columns; null keys come last.
    """
    count, top = rows.agg(F.count(F.lit(1)), F.max(key)).first()
    parts = max(1, math.ceil(count / ROWS_IN_RANGE))
    shares = [1 - i / parts for i in range(1, parts)]
    cuts = rows.agg(F.percentile_approx(key, shares, 10 * parts + 10_000)).first()[0] if shares else []
    starts = sorted({top, *(cuts or [])}, reverse=True) if top is not None else []
    step = math.isqrt(len(starts)) + 1
    groups = [starts[i : i + step] for i in range(0, len(starts), step)] or [[]]
    table = F.from_json(F.lit(json.dumps(groups)), "array<array<bigint>>")
    # The last range that starts at or above the key; found in two steps, as there can be many.
    group = F.greatest(F.size(F.filter(table, lambda g: g[0] >= F.col(key))) - 1, F.lit(0))
    inside = F.greatest(F.size(F.filter(table[group], lambda start: start >= F.col(key))) - 1, F.lit(0))
    last = max(len(starts) - 1, 0)
    own = F.when(F.col(key).isNull(), F.lit(last)).otherwise(group * step + inside)
    first = F.coalesce(table[group][inside] == F.col(key), F.lit(not starts))
    before = F.when(own == 0, F.lit(last)).otherwise(own - 1)

    def place(at: Column, guest: bool) -> Column:
        return F.struct(at.cast("int").alias("range"), F.lit(guest).alias("guest"))

    places = F.when(first, F.array(place(own, False), place(before, True))).otherwise(F.array(place(own, False)))
    placed = rows.select("*", F.explode(places).alias("place"))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.col(key).desc_nulls_last(), *columns)
    following = placed.withColumn("next", F.lead(F.struct(*columns)).over(order))
    return following.where(~F.col("place.guest")).drop("place")


def with_last_third_replaced(text: Column, following: Column) -> Column:
    """The text whose last third gives way to as many characters from the start of another."""
    length = F.char_length(text)
    third = F.floor(length / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), length - third), F.substring(following, F.lit(1), third))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with that copy and the next document."""
    texts = read_parquet(spark, folder, "documents").select("doc_id", whole_text("text").alias("text"))
    printed = texts.withColumn("print", fingerprint(F.col("text")))
    paired = with_next(printed, "doc_id", ["text", "print"])
    edited = paired.withColumn("edited", with_last_third_replaced(F.col("text"), F.col("next.text")))
    both = edited.withColumn("edited_print", fingerprint(F.col("edited")))
    return both.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next.print")).alias("near_next"),
    )
