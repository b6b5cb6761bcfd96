"""Texts with the middle last against slices of the same texts in Python."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from syncweave.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "naïve 🙂🙂 text", "line\nbreaks\r\n\n and  blanks ", "has a <S> marker", "<", "<P", "P><S", "é" * 40, "word " * 30_000]


def expected(key: int | None, text: str | None, units) -> tuple:
    text = text or ""
    digest = sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    parts = units(text)
    one, two = sorted(x % (len(parts) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(parts[:one]), "".join(parts[one:two]), "".join(parts[two:])
    if h[3] % 100 < 20:
        return "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit,units", [(None, list), (r"\s+", lambda text: re.findall(r"\S*\s+|\S+", text))])
def test_every_text_is_cut_where_slices_cut_it(spark, unit, units):
    rows = [(i, text, "x", "y") for i, text in enumerate(TEXTS * 6)] + [(None, "no id", "x", "y"), (3, "naïve 🙂🙂 text", "x", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, fill_in_middle string")
    made = fim.with_middle_last(documents, unit=unit)
    assert made.columns == documents.columns
    found = made.withColumn("again", fim.restored(F.col("fill_in_middle.output"), F.col("fill_in_middle.form"))).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row.fill_in_middle) == expected(row.doc_id, row.text, units)
        assert row.again == (row.text or "")
    assert {row.fill_in_middle.form for row in found} == {"plain", "psm", "spm"}


def test_ranks_lead_to_the_sum_of_the_widths_before_them():
    draw = random.Random(3)
    for size in (0, 1, 15, 16, 17, 256, 257, 5000):
        widths = np.array([draw.randint(1, 9) for _ in range(size)], np.int32)
        lanes = fim.SkipList(widths)
        ranks = {0, size, size // 2, *(draw.randint(0, size) for _ in range(50))}
        assert {r: lanes.code_points(r) for r in ranks} == {r: int(widths[:r].sum()) for r in ranks}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert fim.document_middles(spark, str(tmp_path)).collect() == []


def test_documents_query(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in fim.document_middles(spark, str(tmp_path)).collect():
        text = dict(rows)[row.doc_id] or ""
        form, prefix, middle, output = expected(row.doc_id, text, list)
        digests = [sha256(t.encode()).hexdigest() for t in (output, text)]
        assert tuple(row) == (row.doc_id, len(text), form, prefix, middle, *digests)
