"""Fill-in-the-middle: cut texts in three and move the middle to the end.

A text is a row of units, such as code points, words or lines.  Two ranks
drawn from the document's id say after how many units the prefix and the
middle end.  An indexable skip list turns the ranks into places in the text:
the links of its lanes know how many units and how many code points they skip,
so that the way down to a rank adds up both, and no unit is ever cut in two.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.llm.common import read_parquet, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts, so many stay as they are, and so many of the others start with their suffix.
PLAIN, SUFFIX_FIRST = 10, 20
# Links of one lane that a link of the next lane skips.
SKIP = 16

CUTS = T.StructType([T.StructField("prefix_chars", T.IntegerType()), T.StructField("middle_chars", T.IntegerType())])


class SkipList:
    """Lanes of links over a text's units, given the code points of each unit."""

    def __init__(self, code_points: np.ndarray):
        self.units = len(code_points)
        self.lanes = [(np.ones(self.units, np.int32), code_points)]
        while len(self.lanes[-1][0]) > SKIP:
            starts = np.arange(0, len(self.lanes[-1][0]), SKIP)
            self.lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self.lanes[-1]))

    def code_points(self, rank: int) -> int:
        """How many code points the first ``rank`` units have."""
        passed, place, link = 0, 0, 0
        for units, code_points in reversed(self.lanes):
            link *= SKIP
            while link < len(units) and passed + units[link] <= rank:
                passed, place, link = passed + int(units[link]), place + int(code_points[link]), link + 1
        return place


def unit_widths(text: str, unit: str | None) -> np.ndarray:
    """The code points of each unit; a unit ends where a match of ``unit`` ends, and at the end of the text."""
    if unit is None:
        return np.ones(len(text), np.int32)
    ends = [0, *(match.end() for match in re.finditer(unit, text) if match.end()), len(text)]
    widths = np.diff(np.array(ends, np.int32))
    return widths[widths > 0]


def cutter(unit: str | None = None):
    """A column function: a text and two whole numbers to the code points of prefix and middle."""

    @F.arrow_udf(CUTS)
    def cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        for text, *draws in zip(texts, one.to_pylist(), other.to_pylist()):
            lanes = SkipList(unit_widths(text.as_py() or "", unit))
            first, second = (lanes.code_points(rank) for rank in sorted(draw % (lanes.units + 1) for draw in draws))
            found.append((first, second - first))
        return pa.StructArray.from_arrays([pa.array(cuts, pa.int32()) for cuts in zip(*found)] or [pa.array([], pa.int32())] * 2, CUTS.names)

    return cut


def draws(key: str | Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 that depend on the seed and the key only; a null key counts as empty."""
    text = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def with_middle_last(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    seed: int = 1,
    unit: str | None = None,
    name: str = "fill_in_middle",
) -> DataFrame:
    """Add a column ``name``: struct of form, prefix_chars, middle_chars and output.

    Form ``psm`` is prefix, suffix, middle, each after its marker, and ``spm``
    suffix, prefix, middle.  Form ``plain`` is the text itself, without cuts:
    a share of all texts, empty and null ones, and those that contain a marker
    already.  ``unit`` is a pattern that matches up to the end of a unit; None
    takes every code point as one.  A column called ``name`` is replaced; rows
    with equal keys and texts get equal results.
    """
    whole = whole_text(text)
    one, other, form_draw, order_draw = draws(key, seed)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(whole, F.lit(marker))
    plain = (whole == "") | marked | (form_draw % 100 >= 100 - PLAIN)
    form = F.when(plain, "plain").when(order_draw % 100 < SUFFIX_FIRST, "spm").otherwise("psm")

    cut = cutter(unit)(F.when(~plain, whole), one, other)
    cuts = documents.withColumn(name, F.struct(form.alias("form"), cut.alias("cuts")))
    form, before, inside = (F.col(f"{name}.{c}") for c in ("form", "cuts.prefix_chars", "cuts.middle_chars"))
    prefix = F.concat(F.lit(PREFIX), F.substring(whole, F.lit(1), before))
    middle = F.concat(F.lit(MIDDLE), F.substring(whole, before + 1, inside))
    suffix = F.concat(F.lit(SUFFIX), F.substring(whole, before + inside + 1, F.char_length(whole)))
    output = F.when(form == "plain", whole).when(form == "spm", F.concat(suffix, prefix, middle))
    is_cut = form != "plain"
    return cuts.withColumn(
        name,
        F.struct(
            form.alias("form"),
            F.when(is_cut, before).alias("prefix_chars"),
            F.when(is_cut, inside).alias("middle_chars"),
            output.otherwise(F.concat(prefix, suffix, middle)).alias("output"),
        ),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "spm", F.concat(second, middle, first)).otherwise(F.concat(first, middle, second))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Transform every document, cut between any two code points, and restore its text from the result."""
    documents = read_parquet(spark, folder, "documents").select("doc_id", "text")
    made = with_middle_last(documents)
    form, output = F.col("fill_in_middle.form"), F.col("fill_in_middle.output")
    return made.select(
        "doc_id",
        F.char_length(whole_text()).cast("long").alias("n"),
        form.alias("form"),
        *(F.col(f"fill_in_middle.{c}").cast("long").alias(c) for c in ("prefix_chars", "middle_chars")),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored(output, form), 256).alias("restored_sha256"),
    )
