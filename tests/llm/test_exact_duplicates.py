"""Exact copies against grouping in plain Python, over several arrivals and with clashing digests."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from syncweave.llm import exact_duplicates

# Made-up rows: copies that differ in A-Z only, in other letters, in blanks; nulls, repeated rows, a null id.
ROWS = [
    (1, "Same TEXT"),
    (7, "same text"),
    (3, "same text "),
    (4, "Élan"),
    (5, "élan"),
    (6, None),
    (8, ""),
    (9, "long " * 20_000),
    (10, "LONG " * 20_000),
    (11, "twice"),
    (11, "twice"),
    (None, "same text"),
]


def lowered(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected() -> dict[str, tuple[int, int]]:
    groups = defaultdict(list)
    for key, text in ROWS:
        groups[lowered(text)].append(key)
    return {text: (max(k for k in keys if k is not None), len(keys)) for text, keys in groups.items()}


def documents(spark):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in ROWS], "doc_id long, text string, digest string, kept int")


def check(marked, spark):
    texts = {k: lowered(t) for k, t in ROWS if k is not None}
    rows = marked.collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        keep, copies = expected()[texts.get(row.id, "same text")]
        assert (row.keep_id, row.copies) == (keep, copies)
        assert row.kept == (row.id == keep) or row.id == 11
    assert sum(row.kept for row in rows) == len(expected())


def test_groups_equal_texts(spark):
    check(exact_duplicates.mark_copies(documents(spark)), spark)


def test_equal_digests_of_different_texts_do_not_merge(spark):
    check(exact_duplicates.mark_copies(documents(spark), digest=lambda t: F.encode(F.substring(t, 1, 1), "utf-8")), spark)


def test_dropping_keeps_columns_and_one_row_a_text(spark):
    kept = exact_duplicates.drop_copies(documents(spark))
    assert kept.columns == ["doc_id", "text", "digest", "kept"]
    assert sorted(lowered(r.text) for r in kept.collect()) == sorted(expected())


def test_state_outlives_a_run(spark, scratch_dir):
    schema = "id long, locator struct<file:string,row:long>, digest binary"

    def arrive(rows):
        spark.createDataFrame([(i, ("f", i), d) for i, d in rows], schema).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/in")
        exact_duplicates.track_copies(stream, f"{scratch_dir}/checkpoint", f"{scratch_dir}/groups")

    arrive([(1, b"a"), (2, b"b")])
    arrive([(5, b"a"), (3, b"c")])
    changed = spark.read.parquet(f"{scratch_dir}/groups").where("holder.id = 5").collect()
    assert [(bytes(r.digest), r.copies) for r in changed] == [(b"a", 2)]


def test_no_documents(spark):
    assert exact_duplicates.mark_copies(documents(spark).where("false")).collect() == []
