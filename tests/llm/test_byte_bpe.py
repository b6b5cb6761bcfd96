"""Encoding against the tiktoken library, and the round trip back to the text."""

from __future__ import annotations

import os
import re

import pyarrow as pa
import pytest
import tiktoken

from syncweave.llm import byte_bpe

# Made-up texts: blanks of all kinds, long runs, several scripts, text that looks like a special token.
TEXTS = [
    "The cat's hat, it's 12345 dollars!",
    "  two  blanks\tand\n\n\nlines    end  ",
    "a" * 5000,
    "xyzzy" * 300 + " " * 400,
    "Élan vital größer 東京 🎉🎉 <|endoftext|>",
    "the the the the",
    "x",
    "",
    None,
]


@pytest.fixture(scope="module")
def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def test_ids_match_the_library_and_decode_to_the_text(spark, rank_path):
    readme = open(os.path.join(os.environ["TOKENIZER_DIR"], "README.md"), encoding="utf-8").read()
    library = tiktoken.Encoding(
        "own",
        pat_str=re.search('PATTERN = r"""(.*?)"""', readme)[1],
        mergeable_ranks=byte_bpe.read_ranks(rank_path),
        special_tokens={},
    )
    rows = [(i, text, "kept") for i, text in enumerate(TEXTS * 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token string").repartition(3)
    encoded = byte_bpe.encode_documents(documents, rank_path)
    decoded = encoded.withColumn("bytes", byte_bpe.decoder(spark, rank_path)("token_ids")).collect()
    assert len(decoded) == len(rows)
    for row in decoded:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes).decode() == (row.text or "")


def test_long_pieces_merge_as_short_ones(rank_path, monkeypatch):
    ranks = byte_bpe.read_ranks(rank_path)
    pieces = [b" thereafterwards", b"zzzzzzzzzzz", b"qwertyuiopasdfgh", b" antidisestablishmentarianism"]
    short = [byte_bpe.merge_ranked(piece, ranks) for piece in pieces]
    monkeypatch.setattr(byte_bpe, "LONG_PIECE", 0)
    assert [byte_bpe.merge_ranked(piece, ranks) for piece in pieces] == short


@pytest.mark.parametrize("size", [1, 4, 100])
def test_slices_hold_few_pieces_or_one_text(monkeypatch, size):
    monkeypatch.setattr(byte_bpe, "PIECES", size)
    texts = [["a"] * n for n in (3, 0, 1, 9, 0, 0, 2, 2, 5)]
    for held in (texts, []):
        slices = [part.to_pylist() for part in byte_bpe._slices(pa.array(held, pa.list_(pa.string())))]
        assert sum(slices, []) == held
        assert all(sum(map(len, part[1:])) <= size for part in slices)


def test_no_documents_give_no_rows(spark, rank_path):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_documents(documents, rank_path).collect() == []
