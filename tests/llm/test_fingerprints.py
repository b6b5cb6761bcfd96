"""Fingerprints add up, ignore the order of paragraphs and grow apart with the texts."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from syncweave.llm import fingerprints


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r.p for r in rows.select("i", fingerprints.fingerprint(F.col("text")).alias("p")).orderBy("i").collect()]


def test_order_does_not_matter_but_content_does(spark):
    one, turned, other, again, empty = prints(spark, ["a b c\nd e", "d e\na b c", "a b c\nd f", "a b c\nd e", ""])
    assert one == turned == again != other
    assert not any(empty)


def test_paragraphs_are_put_in_and_taken_out(spark):
    whole, start, rest = prints(spark, ["x y z\nlast words é", "x y z", "last words é"])
    row = spark.createDataFrame([(whole, start, rest)], "w array<long>, s array<long>, r array<long>")
    got = row.select(fingerprints.add(F.col("s"), F.col("r")), fingerprints.remove(F.col("w"), F.col("r"))).first()
    assert list(got) == [whole, start]


def test_each_document_meets_the_next(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_IN_RANGE", 4)
    # Made-up texts of every length from 0, with letters of several bytes.
    texts = {i * 7: "".join(chr(0xE0 + (i * k) % 90) for k in range(i)) for i in range(30)}
    rows = [(i, t or None, "x") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, next string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, scratch_dir).collect()}
    order = sorted(texts, reverse=True)
    assert len(got) == len(texts)
    for key, following in zip(order, order[1:] + order[:1], strict=True):
        third = len(texts[key]) // 3
        edited = texts[key][: len(texts[key]) - third] + texts[following][:third]
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[key].n_chars == len(texts[key])
        assert 0 <= got[key].near_next <= 1 and (got[key].near_edited == 1 or edited != texts[key])


def test_likeness_follows_the_shared_part(spark, data_dir):
    got = fingerprints.document_fingerprints(spark, f"{data_dir}/sf0.001").agg(F.avg("near_edited"), F.avg("near_next")).first()
    assert got[0] > 0.6 and got[1] < 0.15


def test_counters_hold_many_millions_of_words(spark):
    one = fingerprints.fingerprint(F.lit("one two three four five"))
    row = spark.range(1).select(one.alias("one"), one.alias("many"))
    for _ in range(24):
        row = spark.createDataFrame(row.select("one", fingerprints.add(F.col("many"), F.col("many")).alias("many")).collect(), row.schema)
    # The same words in the same shares.
    assert row.select(fingerprints.likeness(F.col("one"), F.col("many"))).first()[0] > 0.999
