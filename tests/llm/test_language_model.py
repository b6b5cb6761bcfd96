"""Exact parts against counting in Python; the filter against true counts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from syncweave.llm import language_model


def test_filter_gives_counts_back():
    draw = np.random.default_rng(3)
    grams = np.unique(draw.integers(-(2**62), 2**62, 20_000))
    times = draw.integers(1, 40, len(grams)) ** 2
    table = language_model.build_filter(grams, times)
    read = language_model.read_counts(table, grams)
    steps = np.array(language_model.SCALE)
    assert (read == steps[np.searchsorted(steps, times, side="right") - 1]).mean() > 0.999
    unknown = draw.integers(-(2**62), 2**62, 20_000)
    assert (language_model.read_counts(table, unknown) > 0).mean() < 0.02


def test_filter_grows_with_its_entries():
    grams = np.random.default_rng(4).integers(-(2**62), 2**62, 400_000)
    once = np.ones(len(grams), np.int64)
    few, many = (language_model.build_filter(grams[:n], once[:n]) for n in (4_000, 400_000))
    assert len(many) == 100 * len(few)
    assert (language_model.read_counts(many, grams) > 0).all()


def test_pairs_seen_once_count_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PIECE_BYTES", 20_000)
    # Made-up texts: all of 300 words in 60 orders, so nearly every pair is seen once or twice.
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in draw.permutation(300)) for _ in range(60)]
    split = [["", *text.split(), ""] for text in texts]
    own = Counter(w for words in split for w in words[1:])
    after = Counter(pair for words in split for pair in zip(words, words[1:], strict=False))
    total = sum(own.values()) + len(own) + 1
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    read = lambda n: max(step for step in language_model.SCALE if step <= n)
    for row in language_model.score_documents(documents, F.lit(True)).collect():
        pairs = list(zip(split[row.id], split[row.id][1:], strict=False))
        chances = [
            math.prod(300 * (mix * read(after[a, b]) / own[a] + (1 - mix) * (own[b] + 1) / total) for a, b in pairs)
            for mix in language_model.MIXTURES
        ]
        assert row.score == pytest.approx(math.log10(sum(chances) / len(chances)) - len(pairs) * math.log10(300), abs=0.5)


@pytest.mark.parametrize("broadcast_bytes", [1 << 25, 0])
@pytest.mark.parametrize("piece_bytes", [1 << 23, 500])
def test_base_score_and_counts(spark, monkeypatch, piece_bytes, broadcast_bytes):
    monkeypatch.setattr(language_model, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", broadcast_bytes)
    # Made-up texts with nulls, blanks, repeated rows and words that only one side has.
    texts = ["the cat sat", "The CAT  ran", None, "", "é É the", "new words", "the the the cat", "the cat sat", "x " * 5000]
    rows = [(i, t, i not in (5, 7), "x") for i, t in enumerate(texts)] + [(0, "the cat sat", True, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string")
    split = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split() + [""]
    counts = Counter(w for _, t, learn, _ in rows if learn for w in split(t))
    total = sum(counts.values())
    scored = language_model.score_documents(documents, F.col("learn")).collect()
    assert len(scored) == len(rows)
    for row in scored:
        words = split(texts[row.id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert row.held_out == (row.id in (5, 7)) and row.score < 0


def test_held_out_texts_score_above_the_base(spark, data_dir):
    scores = language_model.document_scores(spark, f"{data_dir}/sf0.01").where("held_out")
    score, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_saved_model_scores_other_texts_alike_broadcast_or_not(spark, monkeypatch, tmp_path):
    # Made-up texts; the others are ten times as many, so copies of each part share them.
    draw = np.random.default_rng(6)
    made_up = lambda n: [(i, " ".join(f"w{w}" for w in draw.integers(0, 500, 80))) for i in range(n)]
    monkeypatch.setattr(language_model, "PIECE_BYTES", 2_000)
    learnt, others = (spark.createDataFrame(made_up(n), "doc_id long, text string") for n in (40, 400))
    language_model.fit(learnt).write.parquet(f"{tmp_path}/model")
    model = spark.read.parquet(f"{tmp_path}/model")
    scores = []
    for limit in (1 << 25, 0):
        monkeypatch.setattr(language_model, "BROADCAST_BYTES", limit)
        scores.append(sorted(language_model.score(others, model).collect()))
    assert len(scores[0]) == 400 and scores[0] == scores[1]
    assert scores[0][0].train_tokens == 40 * 81


def test_nothing_learnt(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = language_model.score_documents(documents, F.lit(False)).first()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (True, 3, 0, 0, 0.0)


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_documents(documents, F.lit(True)).collect() == []
