"""Toxic documents by a support vector machine on a gapped subsequence kernel.

Two strings are alike when they share subsequences of three characters; each
weighs less the wider it is spread, so an insult with characters put in, left
out or added to its end still resembles itself.  The machine learns from words
of labelled documents.  Landmark words stand for the kernel's feature space
(Nyström), and what is learnt folds into one weight per subsequence, so scoring
a word needs no landmark.  A document is judged by its three worst words.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.llm.common import WORD, lower_ascii, read_parquet, remainder, saved, whole_text
from syncweave.operators.joins import broadcast_if_small

FOLDS = 5
# Fit on at most about this many labelled documents, drawn by hash.
LABELLED = 50_000
TOXIC_WORDS, CLEAN_WORDS = 512, 3000
# The first machine learns from clean words as they come, each further one also from
# so many that the last one took for toxic: the clearest cases and the most common.
ROUNDS, CONFUSED_WORDS = 3, 600
TOXIC_LANDMARKS, CLEAN_LANDMARKS = 128, 256
# Characters fall into 64 classes; a subsequence spans at most SPAN characters.
CLASSES, SPAN, DECAY = 64, 5, 0.7
SPREADS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
WINDOW = 24
WORST = 3
ROWS = 2000


class WordModel(NamedTuple):
    weights: np.ndarray  # one per subsequence
    offset: float


class Model(NamedTuple):
    words: WordModel
    line: list[float]  # slopes for the worst words' values, and the offset


NOTHING_TOXIC = Model(WordModel(np.zeros(CLASSES**3), -1.0), [0.0] * WORST + [-10.0])


def words_of(text: Column) -> Column:
    """The distinct words in lower case, single characters in a row joined to one word."""
    joined = F.regexp_replace(lower_ascii(text), r"(?<=(?:^|\s)\S) (?=\S(?:\s|$))", "")
    return F.array_distinct(F.regexp_extract_all(joined, F.lit(WORD), F.lit(0)))


def _windows(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words, their start marked, cut into overlapping windows, and where each word's windows start."""
    words = [f"^{w}" for w in words]
    cut = [[w] if len(w) <= WINDOW else [w[i : i + WINDOW] for i in range(0, len(w) - SPAN, WINDOW // 2)] for w in words]
    return [part for parts in cut for part in parts], np.cumsum([0, *map(len, cut)])[:-1]


def _subsequences(parts: list[str]):
    """For each spread: the weight, the codes of all subsequences, and which of them exist."""
    points = np.array(parts, f"U{WINDOW}").view(np.uint32).reshape(len(parts), WINDOW).astype(np.int32)
    letter = (points >= ord("a")) & (points <= ord("z"))
    classes = np.where(letter, points - ord("a"), 26 + points % (CLASSES - 26))
    for a, b in SPREADS:
        end = WINDOW - b
        codes = (classes[:, :end] * CLASSES + classes[:, a : a + end]) * CLASSES + classes[:, b:]
        yield DECAY**b, codes, points[:, b:] > 0


def _weigh(parts: list[str], weights: np.ndarray) -> np.ndarray:
    """The product of each string's subsequence vector, scaled by its length, with ``weights``."""
    total, scale = np.zeros(len(parts)), np.full(len(parts), 1e-9)
    for decay, codes, there in _subsequences(parts):
        total += decay * np.where(there, weights[codes], 0).sum(axis=1)
        scale += decay**2 * there.sum(axis=1)
    return total / np.sqrt(scale)


def _vector(part: str) -> np.ndarray:
    vector, scale = np.zeros(CLASSES**3), 1e-9
    for decay, codes, there in _subsequences([part]):
        np.add.at(vector, codes[there], decay)
        scale += decay**2 * there.sum()
    return vector / np.sqrt(scale)


def worst(words: list[str], model: WordModel) -> np.ndarray:
    """The highest value among each word's windows."""
    if not words:
        return np.zeros(0)
    parts, starts = _windows(words)
    return np.maximum.reduceat(_weigh(parts, model.weights), starts) + model.offset


def fit_words(toxic: list[str], clean: dict[str, int]) -> WordModel:
    """A linear machine on Nyström features; clean words weigh more the more documents hold them."""
    bad, good = ([f"^{w}"[:WINDOW] for w in words] for words in (toxic, clean))
    landmarks = list(dict.fromkeys(bad[:TOXIC_LANDMARKS] + good[:CLEAN_LANDMARKS]))
    # A landmark's vector takes megabytes, so it is made again where it is needed.
    kernel = np.column_stack([_weigh(landmarks + bad + good, _vector(mark)) for mark in landmarks])
    values, axes = np.linalg.eigh(kernel[: len(landmarks)])
    kernel = kernel[len(landmarks) :]
    usable = values > 1e-6
    whiten = axes[:, usable] / np.sqrt(values[usable])
    features = np.column_stack([kernel @ whiten, np.ones(len(kernel))])
    sign = np.repeat([1.0, -1.0], [len(bad), len(good)])
    weight = np.concatenate([np.full(len(bad), len(good) / len(bad)), 1 + np.log(list(clean.values()))])
    plane = _squared_hinge(features, sign, weight)
    weights = np.zeros(CLASSES**3)
    for share, mark in zip(whiten @ plane[:-1], landmarks, strict=True):
        weights += share * _vector(mark)
    return WordModel(weights, plane[-1])


def _squared_hinge(x: np.ndarray, sign: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton steps on the L2 support vector machine."""
    plane = np.zeros(x.shape[1])
    for _ in range(40):
        inside = sign * (x @ plane) < 1
        held = x[inside] * weight[inside, None]
        new = np.linalg.solve(np.eye(x.shape[1]) + held.T @ x[inside], held.T @ sign[inside])
        if np.allclose(new, plane, atol=1e-6):
            break
        plane = new
    return plane


def worst_words(spark: SparkSession, model: WordModel) -> Callable[[Column], Column]:
    """A column function: an array of words to the values of its worst ones, from -1 to 1, worst first."""
    shared = spark.sparkContext.broadcast(WordModel(model.weights.astype(np.float32), model.offset))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def score(rows: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(rows), ROWS):
            part = rows.slice(at, ROWS)
            coded = part.flatten().dictionary_encode()
            values = np.clip(worst(coded.dictionary.to_pylist(), shared.value)[coded.indices.to_numpy()], -1, 1)
            sizes = part.value_lengths().to_numpy()
            values = np.append(values[np.lexsort((-values, np.repeat(np.arange(len(part)), sizes)))], -1.0)
            places = (np.cumsum(sizes) - sizes)[:, None] + np.arange(WORST)
            found.append(values[np.where(np.arange(WORST) < sizes[:, None], places, -1)])
        ends = np.arange(0, (len(rows) + 1) * WORST, WORST, dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*found, np.zeros((0, WORST))]).ravel())

    return score


def _word_counts(labelled: DataFrame) -> DataFrame:
    """(word, toxic, clean): the labelled documents that hold each word."""
    words = labelled.select("toxic", F.explode(words_of(F.col("text"))).alias("word"))
    return words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def _telling_words(counts: DataFrame, toxic: int, clean: int) -> list[str]:
    """Words far more common in toxic documents than chance allows among so many words."""
    share = toxic / (toxic + clean)
    seen = F.col("toxic") + F.col("clean")
    ratio = F.col("toxic") * F.log(F.col("toxic") / (seen * share))
    ratio += F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0.0)
    chance = np.log(max(counts.count(), 1)) + 2
    telling = counts.where((F.col("toxic") > seen * share) & (F.length("word") >= 3)).withColumn("ratio", ratio)
    rows = telling.where(F.col("ratio") > chance).orderBy(F.desc("ratio"), "word").limit(TOXIC_WORDS).collect()
    return [row.word for row in rows]


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Model:
    """Learn from documents with a label.

    Rows without a label are left out.  Without both kinds of documents, or
    without telling words, nothing is toxic.
    """
    known = labels.where("toxic is not null").select(F.col(key).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where(remainder("id", FOLDS) != 0)
    share = min(1.0, LABELLED / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = documents.select(F.col(key).alias("id"), whole_text(text).alias("text"))
    labelled = saved(texts.join(broadcast_if_small(saved(drawn, "labels")), "id"), "labelled")
    toxic, clean = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not toxic or not clean:
        return NOTHING_TOXIC
    counts = saved(_word_counts(labelled), "word-counts")
    telling = _telling_words(counts, toxic, clean)
    if not telling:
        return NOTHING_TOXIC
    harmless = counts.where("clean > 0 and toxic <= clean")
    drawn = harmless.orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS * 2 // 3)
    common = harmless.orderBy(F.desc("clean"), "word").limit(CLEAN_WORDS // 3)
    negatives = {row.word: row.clean for row in drawn.collect() + common.collect()}
    words = fit_words(telling, negatives)
    for _ in range(ROUNDS):
        value = worst_words(harmless.sparkSession, words)(F.array("word"))[0]
        doubtful = harmless.select("word", "clean", value.alias("value")).where("value > -0.5")
        for order in (F.desc((F.col("value") + 1) * F.log1p("clean")), F.desc("value")):
            negatives |= {row.word: row.clean for row in doubtful.orderBy(order, "word").limit(CONFUSED_WORDS).collect()}
        words = fit_words(telling, negatives)
    values = worst_words(labelled.sparkSession, words)(words_of(F.col("text")))
    rows = labelled.select("toxic", values.alias("values")).toPandas()
    return Model(words, _logistic(np.stack(rows["values"]), rows["toxic"].to_numpy()))


def _logistic(values: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Slopes and offset that turn a document's worst values into a probability."""
    x = np.column_stack([values, np.ones(len(values))])
    line = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (x * (chance * (1 - chance))[:, None]) + 0.01 * np.eye(len(line))
        line = line + np.linalg.solve(slope, x.T @ (toxic - chance) - 0.01 * line)
    return line.tolist()


def with_toxicity(documents: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add a column ``name``, from 0 to 1, to every row; a null or empty text is scored as one without words."""
    *slopes, offset = model.line
    scored = documents.withColumn(name, worst_words(documents.sparkSession, model.words)(words_of(whole_text(text))))
    total = sum((F.col(name)[i] * slope for i, slope in enumerate(slopes)), F.lit(offset))
    return scored.withColumn(name, 1 / (1 + F.exp(-total)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labels outside fold 0 and score every document."""
    documents = read_parquet(spark, folder, "documents").select("doc_id", "text")
    model = fit(documents, read_parquet(spark, folder, "labels"))
    return with_toxicity(documents, model).select(
        "doc_id",
        (remainder("doc_id", FOLDS) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
