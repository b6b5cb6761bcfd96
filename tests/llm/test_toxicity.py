"""Held-out accuracy, disguised words and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from syncweave.llm import toxicity


def test_disguised_words_resemble_their_originals():
    # Made-up stand-ins for insults, and harmless words.
    bad = ["grumblewort", "snarkfizz", "blatherkin"]
    good = {w: 5 for w in ["garden", "window", "thunder", "number", "snow", "blanket", "kindness", "worth", "with", "and"]}
    model = toxicity.fit_words(bad, good)
    assert (toxicity.worst(["grum.blewort", "snarkffizz", "blatherkins", "snarkfiz"], model) > 0).all()
    assert (toxicity.worst(["gardens", "thundering", "a", "snowman"], model) < 0).all()


def test_held_out_documents(spark, data_dir):
    scored = toxicity.document_toxicity(spark, f"{data_dir}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = scored.join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {row.toxic: row.share for row in rows}
    assert share[1] > 0.8 and share[0] < 0.03


def test_odd_texts_and_no_labels(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000), (4, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels)
    scores = toxicity.with_toxicity(documents, model).collect()
    assert len(scores) == 4 and all(0 <= row.toxicity < 0.5 for row in scores)
    assert toxicity.with_toxicity(documents.where("false"), model).collect() == []
    assert np.isfinite(toxicity.worst(["y" * 10_000, "é", "💥💥💥💥"], model.words)).all()
