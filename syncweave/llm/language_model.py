"""Score texts with an n-gram model held in log-frequency Bloom filters.

A filter keeps no n-grams, only bits: an n-gram seen c times is put in once
for every step of a rising scale up to c, and its count is read back by asking
for one step after another until the answer is no.  Wrong answers are rare and
only ever make a count too high.

The model is a table with one row for each part: the filter of the word pairs
that fall to it, and exact counts of its words.  It grows with the corpus, can
be written and read like any table, and scores any texts.  A small model is
broadcast.  A large one stays where it is: batches of texts ask its parts for
their distinct n-grams, and only where they have some.

The probability of a word mixes its count after the word before it with its
own count.  How much either counts is averaged over several mixtures for every
document, so copied and new text are both scored well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.llm.common import WORD, lower_ascii, read_parquet, remainder, saved, whole_text

FOLDS, HELD_OUT = 7, 2
# Each part of the model has the n-grams of about so much text, and each batch of texts to score is twice as much.
PIECE_BYTES = 1 << 23
# So many tokens are counted at once.
COUNTED_TOKENS = 1 << 22
# Every Python worker holds a broadcast model, so only one up to this size is sent.
BROADCAST_BYTES = 1 << 25
PROBES = 10
# With so many probes, this keeps wrong answers near 1 in 10,000.
BITS_PER_ENTRY = 20
# The steps at which a count is recorded, each about 1.4 times the last: 1, 2, 3, 4, 6, 8, 12, 16, ...
SCALE = sorted({math.ceil(2 ** (i / 2) - 1e-6) for i in range(100)})
MIXTURES = (0.0, 0.1, 0.5, 0.9)


def tokens(text: Column) -> Column:
    """Hashes of the words and, last, of the end of the text."""
    words = F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0))
    return F.transform(F.concat(words, F.array(F.lit(""))), lambda word: F.xxhash64(word))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ (numbers >> np.uint64(29))


def _places(grams: np.ndarray, step: int, size: int) -> Iterator[np.ndarray]:
    """The bit of each n-gram for one step, probe by probe."""
    mixed = _mixed(grams.view(np.uint64) ^ np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
    stride = (mixed >> np.uint64(32)) | np.uint64(1)
    for probe in range(PROBES):
        yield ((mixed + stride * np.uint64(probe)) % np.uint64(size)).astype(np.int64)


def build_filter(grams: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The filter of n-grams and their counts, as bytes; it is as large as its entries need."""
    entries = int(np.searchsorted(SCALE, times, side="right").sum())
    bits = np.zeros(8 * math.ceil(max(entries, 1) * BITS_PER_ENTRY / 8), bool)
    for number, step in enumerate(SCALE):
        held = times >= step
        if not held.any():
            break
        grams, times = grams[held], times[held]
        for places in _places(grams, number, len(bits)):
            bits[places] = True
    return np.packbits(bits)


def _read_steps(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How many steps are recorded of each n-gram."""
    found, open_ = np.zeros(len(grams), np.uint8), np.arange(len(grams))
    for number in range(len(SCALE)):
        held = np.ones(len(open_), np.int64)
        for places in _places(grams[open_], number, 8 * len(table)):
            held &= table[places >> 3] >> (7 - (places & 7))
        open_ = open_[held == 1]
        if not len(open_):
            break
        found[open_] = number + 1
    return found


def _counts(steps: np.ndarray) -> np.ndarray:
    return np.array([0, *SCALE])[steps]


def read_counts(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The recorded count of each n-gram, 0 if there is none."""
    return _counts(_read_steps(table, grams))


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The values between each two bounds, as bytes."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _bounds(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy())]) // np.dtype(kind).itemsize


class _Batch:
    """The words and word pairs of a batch of texts, and the order in which it asks for them."""

    def __init__(self, rows: pa.Table):
        lists = rows["tokens"].combine_chunks()
        self.words = lists.flatten().to_numpy()
        self.sizes = lists.value_lengths().to_numpy()
        self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        self.pairs = (_mixed(self.before(self.words).view(np.uint64)) + self.words.view(np.uint64)).view(np.int64)

    def before(self, values: np.ndarray) -> np.ndarray:
        """The value of the token before each; every text ends, and starts after an end."""
        moved = np.roll(values, 1)
        moved[self.starts] = values[self.starts + self.sizes - 1]
        return moved


def _by_part(grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams part by part, where each part starts and the last ends, and where each given n-gram is."""
    distinct, at = np.unique(grams, return_inverse=True)
    part = distinct.view(np.uint64) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return distinct[order], np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64)), place[at]


def _within_part(pairs: np.ndarray, parts: int) -> np.ndarray:
    """32 bits that tell the word pairs of a part from each other about as well as its filter does."""
    return (pairs.view(np.uint64) // np.uint64(parts)).astype(np.uint32)


def _wide(pairs: np.ndarray) -> np.ndarray:
    """The 32 bits of each pair spread over 64, as filters take them."""
    return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _used(columns: dict) -> pa.Table:
    """The rows of the parts that have any n-grams."""
    table = pa.table(columns)
    return table.filter(pc.greater(pc.add(pc.binary_length(table["words"]), pc.binary_length(table["pairs"])), 0))


def _counting(parts: int):
    """Count the n-grams of many texts at once: a row for each part that has some of them."""

    def counted(rows: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        batch = _Batch(pa.Table.from_batches(rows))
        columns = {"part": pa.array(np.arange(parts))}
        for name, grams in (("word", batch.words), ("pair", batch.pairs)):
            distinct, bounds, place = _by_part(grams, parts)
            times = np.bincount(place, minlength=len(distinct)).astype(np.uint32)
            sent = distinct if name == "word" else _within_part(distinct, parts)
            columns |= {f"{name}s": _packed(sent, bounds), f"{name}_times": _packed(times, bounds)}
        return _used(columns).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for rows in batches:
            if rows.num_rows:
                waiting.append(rows)
                held += pc.sum(pc.list_value_length(rows["tokens"])).as_py()
            if held >= COUNTED_TOKENS:
                yield from counted(waiting)
                waiting, held = [], 0
        if waiting:
            yield from counted(waiting)

    return count


def _summed(grams: np.ndarray, times: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams, in order, and their counts."""
    distinct, at = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(at, _unpacked(times, np.uint32), len(distinct)).astype(np.int64)


def _learning(parts: int):
    """Make one part of the model from what was counted for it."""

    def learn(counted: pa.Table) -> pa.Table:
        words, times = _summed(_unpacked(counted["words"], np.int64), counted["word_times"])
        pairs, pair_times = _summed(_unpacked(counted["pairs"], np.uint32), counted["pair_times"])
        row = {"part": counted["part"][0].as_py(), "parts": parts, "words": words.tobytes(), "word_times": times.tobytes()}
        row |= {"pairs": build_filter(_wide(pairs), pair_times).tobytes(), "learnt": int(times.sum()), "distinct": len(words)}
        return pa.Table.from_pylist([row])

    return learn


def fit(documents: DataFrame, text: str = "text") -> DataFrame:
    """The model of all given texts, a null one counting as empty, as a table.

    Write it anywhere as Parquet and read it again to score other texts.
    """
    size = documents.agg(F.sum(F.octet_length(whole_text(text)))).first()[0] or 0
    parts = math.ceil((size + 1) / PIECE_BYTES)
    counted = documents.select(tokens(whole_text(text)).alias("tokens")).mapInArrow(
        _counting(parts), "part long, words binary, word_times binary, pairs binary, pair_times binary"
    )
    model = "part long, parts long, words binary, word_times binary, pairs binary, learnt long, distinct long"
    return saved(counted.groupBy("part").applyInArrow(_learning(parts), model), "language-model")


def _look_up(part: dict | None, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact counts of words and recorded steps of pairs in one part of the model, which may have nothing."""
    if part is None:
        return np.zeros(len(words), np.int64), np.zeros(len(pairs), np.uint8)
    known, times = np.frombuffer(part["words"], np.int64), np.frombuffer(part["word_times"], np.int64)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    found = np.where(known[at] == words, times[at], 0) if len(known) else np.zeros(len(words), np.int64)
    return found, _read_steps(np.frombuffer(part["pairs"], np.uint8), _wide(pairs))


def _scores(rows: pa.Table, batch: _Batch, own: np.ndarray, steps: np.ndarray, learnt: int, distinct: int) -> pa.Table:
    """Score a batch of texts from the count of each word and the recorded steps of each pair."""
    after, before = _counts(steps), batch.before(own)
    alone = (own + 1) / (learnt + distinct + 1)
    follows = np.minimum(after, before) / np.maximum(before, 1)
    logs = []
    for mix in MIXTURES:
        chance = np.where(before > 0, mix * follows + (1 - mix) * alone, alone)
        logs.append(np.add.reduceat(np.log10(chance), batch.starts))
    best = np.max(logs, axis=0)
    return pa.table(
        {
            "id": rows["id"],
            "n_tokens": pa.array(batch.sizes, pa.int64()),
            "n_known": pa.array(np.add.reduceat((own > 0).astype(np.int64), batch.starts)),
            "train_tokens": pa.array(np.full(len(rows), learnt)),
            "base_score": pa.array(np.add.reduceat(np.log10(alone), batch.starts)),
            "score": pa.array(best + np.log10(np.mean([10.0 ** (log - best) for log in logs], axis=0))),
        }
    )


def _with_whole_model(texts: DataFrame, model: DataFrame, parts: int, totals: tuple[int, int], schema: T.StructType) -> DataFrame:
    """Score texts where they are, with the model broadcast."""
    sent = texts.sparkSession.sparkContext.broadcast({row.part: row.asDict() for row in model.collect()})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in map(lambda rows: pa.Table.from_batches([rows]), batches):
            if not len(rows):
                continue
            batch = _Batch(rows)
            words, word_bounds, word_at = _by_part(batch.words, parts)
            pairs, pair_bounds, pair_at = _by_part(batch.pairs, parts)
            of_part = [np.split(words, word_bounds[1:-1]), np.split(_within_part(pairs, parts), pair_bounds[1:-1])]
            found = [_look_up(sent.value.get(part), *grams) for part, grams in enumerate(zip(*of_part, strict=True))]
            own, steps = (np.concatenate(answers) for answers in zip(*found, strict=True))
            yield from _scores(rows, batch, own[word_at], steps[pair_at], *totals).to_batches()

    return texts.select("id", tokens(F.col("text")).alias("tokens")).mapInArrow(score, schema)


def _asking_parts(texts: DataFrame, model: DataFrame, parts: int, totals: tuple[int, int], schema: T.StructType) -> DataFrame:
    """Score batches of texts by what the parts of the model answer them.

    A batch sends a row only to parts that it has n-grams for, so there are
    never more rows than n-grams.  With many texts for the size of the model,
    several copies of each part share the batches.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = math.ceil((size + 1) / (2 * PIECE_BYTES))
    copies = math.ceil(batches / parts)
    dealt = texts.withColumn("batch", F.pmod(F.xxhash64("id", "text"), F.lit(batches))).repartition("batch")
    # Only now, as texts are smaller to send than their tokens.
    dealt = dealt.select("batch", "id", tokens(F.col("text")).alias("tokens"))

    def ask(rows: pa.Table) -> pa.Table:
        batch, number = _Batch(rows), rows["batch"][0].as_py()
        words, word_bounds, _ = _by_part(batch.words, parts)
        pairs, pair_bounds, _ = _by_part(batch.pairs, parts)
        columns = {"batch": pa.array(np.full(parts, number)), "part": pa.array(np.arange(parts)), "copy": pa.array(np.full(parts, number % copies))}
        return _used(columns | {"words": _packed(words, word_bounds), "pairs": _packed(_within_part(pairs, parts), pair_bounds)})

    def answer(asked: pa.Table, learnt: pa.Table) -> pa.Table:
        part = learnt.to_pylist()[0] if len(learnt) else None
        times, steps = _look_up(part, _unpacked(asked["words"], np.int64), _unpacked(asked["pairs"], np.uint32))
        columns = {"times": _packed(times, _bounds(asked["words"], np.int64)), "steps": _packed(steps, _bounds(asked["pairs"], np.uint32))}
        return pa.table({"batch": asked["batch"], "part": asked["part"], **columns})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        batch, answers = _Batch(rows), answers.sort_by("part")
        own = _unpacked(answers["times"], np.int64)[_by_part(batch.words, parts)[2]]
        steps = _unpacked(answers["steps"], np.uint8)[_by_part(batch.pairs, parts)[2]]
        return _scores(rows, batch, own, steps, *totals)

    asked = dealt.groupBy("batch").applyInArrow(ask, "batch long, part long, copy long, words binary, pairs binary")
    copied = model.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    answers = asked.groupBy("part", "copy").cogroup(copied.groupBy("part", "copy")).applyInArrow(
        answer, "batch long, part long, times binary, steps binary"
    )
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(score, schema)


def score(documents: DataFrame, model: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts with a model that ``fit`` made, from these texts or others.

    Returns id, n_tokens, n_known, train_tokens, base_score and score, one row
    per document, repeated rows too.  A null text counts as empty and has the
    end as its only token.  The base is the sum over tokens of
    log10((count + 1) / (all tokens + distinct tokens + 1)), from exact counts.
    """
    size = sum(F.octet_length(name).cast("long") for name in ("words", "word_times", "pairs"))
    parts, learnt, distinct, size = model.agg(F.max("parts"), F.sum("learnt"), F.sum("distinct"), F.sum(size)).first()
    texts = documents.select(F.col(key).alias("id"), whole_text(text).alias("text"))
    kinds = {"n_tokens": T.LongType(), "n_known": T.LongType(), "train_tokens": T.LongType()}
    kinds |= {"base_score": T.DoubleType(), "score": T.DoubleType()}
    schema = T.StructType([texts.schema["id"], *(T.StructField(name, kind) for name, kind in kinds.items())])
    scored = _with_whole_model if (size or 0) <= BROADCAST_BYTES else _asking_parts
    return scored(texts, model, parts or 1, (learnt or 0, distinct or 0), schema)


def score_documents(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds and score all rows, as ``score`` does.

    ``held_out`` tells the rows that the model has not learnt from.
    """
    learnt_from = F.coalesce(training, F.lit(False))
    read = documents.select(F.struct(F.col(key).alias("id"), (~learnt_from).alias("held_out")).alias("row"), F.col(text).alias("text"))
    scored = score(read, fit(documents.where(learnt_from), text), "row")
    return scored.select("id.id", "id.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of those outside the held-out fold."""
    documents = read_parquet(spark, folder, "documents")
    scored = score_documents(documents, remainder("doc_id", FOLDS) != HELD_OUT)
    return scored.withColumnRenamed("id", "doc_id")
