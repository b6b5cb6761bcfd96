"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Spark cuts each text into pieces by the split pattern.  Each distinct piece of
an Arrow batch is encoded once, by merging again and again the leftmost
neighbouring pair of parts whose joined bytes have the lowest rank; its ids
are then copied to all places where it stands.  Decoding joins the bytes of
the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.llm.common import read_parquet, whole_text

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary; (?U) lets \s match all Unicode blanks.
SPLIT = r"""(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A Python worker remembers the ids of the last pieces: between one and two times this many (some 50 to 100 MB).
REMEMBERED_PIECES = 1 << 18
_known: dict[str, bytes] = {}
_earlier: dict[str, bytes] = {}
# Longer pieces are merged with a heap, so that their time stays near linear.
LONG_PIECE = 256
# Pieces handled at a time inside an Arrow batch, which bounds the memory; a longer text is alone.
PIECES = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary: one line a token, base64 of its bytes and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_ranked(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    rank, none = ranks.get, len(ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]  # of each part and the next
    while pairs and (lowest := min(pairs)) < none:
        at = pairs.index(lowest)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = rank(parts[at] + parts[at + 1], none)
        if at:
            pairs[at - 1] = rank(parts[at - 1] + parts[at], none)
    return [ranks[part] for part in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    size = len(piece)
    end = list(range(1, size + 1))  # where the part that starts here ends, 0 if none does
    before = list(range(-1, size - 1))  # where the part before this one starts

    def pair(start: int, stop: int) -> list[tuple[int, int, int]]:
        rank = ranks.get(piece[start:stop])
        return [] if rank is None else [(rank, start, stop)]

    pairs = [p for i in range(size - 1) for p in pair(i, i + 2)]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = end[start]
        if not middle or middle == size or end[middle] != stop:
            continue  # one of its parts has been merged meanwhile
        end[start], end[middle] = stop, 0
        new = []
        if stop < size:
            before[stop] = start
            new += pair(start, end[stop])
        if start:
            new += pair(before[start], stop)
        for p in new:
            heappush(pairs, p)
    return [ranks[piece[i : end[i]]] for i in range(size) if end[i]]


def _spread(pieces: pa.ListArray, ranks: dict[bytes, int]) -> pa.ListArray:
    """The ids of each row's pieces, each distinct piece encoded once."""
    coded = pieces.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    global _known, _earlier
    if len(_known) > REMEMBERED_PIECES:
        _known, _earlier = {}, _known
    for piece in distinct:
        if piece not in _known:
            _known[piece] = _earlier.get(piece) or array("i", merge_ranked(piece.encode(), ranks)).tobytes()
    ids = list(map(_known.__getitem__, distinct))
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    firsts = np.cumsum(sizes) - sizes
    places = coded.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes[places])]).astype(np.int64)
    at = np.repeat(firsts[places] - ends[:-1], sizes[places]) + np.arange(ends[-1])
    values = np.frombuffer(b"".join(ids), np.int32)[at]
    rows = np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy())]).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends[rows], pa.int32()), pa.array(values, pa.int32()))


def _slices(pieces: pa.ListArray) -> Iterator[pa.ListArray]:
    """The rows in order, cut where another ``PIECES`` pieces are full."""
    filled = np.cumsum(pieces.value_lengths().to_numpy(), dtype=np.int64) // PIECES
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(pieces)]
    return (pieces.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def encoder(spark: SparkSession, rank_path: str):
    """A column function: the pieces of a text (array of string) to its token ids."""
    shared = spark.sparkContext.broadcast(read_ranks(rank_path))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(pieces: pa.Array) -> pa.Array:
        return pa.concat_arrays([_spread(part, shared.value) for part in _slices(pieces)])

    return encode


def decoder(spark: SparkSession, rank_path: str):
    """A column function: token ids to the bytes they stand for."""
    shared = spark.sparkContext.broadcast(read_ranks(rank_path))

    @F.arrow_udf(T.BinaryType())
    def decode(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = sorted(shared.value, key=shared.value.get)
        vocabulary = pa.array(tokens, pa.binary())
        for ids in rows:
            joined = vocabulary.take(ids.flatten())
            ends = np.frombuffer(joined.buffers()[1], np.int32)
            row_ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]).astype(np.int64)
            offsets = ends[row_ends].astype(np.int32)
            yield pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), joined.buffers()[2]])

    return decode


@F.arrow_udf(T.StringType())
def ids_sha256(rows: pa.Array) -> pa.Array:
    """SHA-256 of the ids as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(ids.values.to_numpy().astype("<u4").tobytes()).hexdigest() for ids in rows])


def encode_documents(documents: DataFrame, rank_path: str, text: str | Column = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to every row; a null or empty text has no ids."""
    encode = encoder(documents.sparkSession, rank_path)
    pieces = F.regexp_extract_all(whole_text(text), F.lit(SPLIT), F.lit(0))
    return documents.withColumn("token_ids", encode(pieces))


def token_digests(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token counts and digests of both sides."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    documents = read_parquet(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, path).select("doc_id", "token_ids")
    decode = decoder(spark, path)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2(decode("token_ids"), 256).alias("decoded_sha256"),
    )
