"""From raw documents to token ids: the stages of the corpus pipeline, in order.

Each stage takes the documents that the one before it kept, as a table in the
shared work folder, and returns those that go on; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.llm import byte_bpe, exact_duplicates, near_duplicates, source_mixing, toxicity
from syncweave.llm.common import read_parquet, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, judged by a model of the labelled ones."""
    model = toxicity.fit(docs, read_parquet(spark, sf_dir, "labels"))
    return toxicity.with_toxicity(docs, model, name="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_duplicates.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its target weight."""
    return source_mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every text by its token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    encoded = byte_bpe.encode_documents(docs, ranks)
    return encoded.select("doc_id", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each result written and read again."""
    docs = read_parquet(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
