"""The stages one after another on real tables."""

from __future__ import annotations

import corpus_pipeline
from syncweave.llm.common import read_parquet, saved


def test_each_stage_goes_on_from_the_last(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = read_parquet(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
        counts.append(docs.count())
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    toxic, copies, near, mixed, encoded = counts[1:]
    assert counts[0] > toxic > copies > near > 0
    assert mixed == encoded
    assert docs.where("n_tokens != size(token_ids)").isEmpty()
