"""Group spelling variants: each rare word with the frequent word one letter away.

Letters are dealt into a few groups, and a word is described by how many
letters of each group it has.  These counts, one after the other, lead down a
trie to the words that share them.  One inserted, deleted or replaced letter
raises at most one count and lowers at most one, so a depth-first search that
may spend one surplus and one deficit reaches every word within one edit.  The
words at the leaves are then compared letter by letter.

The trie is cut into branches by its first levels.  Each branch is searched by
one task, for its own words and for those whose budget reaches it from others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave.llm.common import lower_ascii, saved, whole_text
from syncweave.operators.joins import broadcast_if_small

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Levels of the trie.  The counts of a word fit in one number, those above MOST counting as MOST.
LEVELS, BITS = 12, 5
MOST = (1 << BITS) - 1
# So many letters are dealt into the groups by how common they are; all others share the last group.
DEALT_LETTERS = 600
# Branches are cut deeper until none has more words than this, as far as there are levels.
WORDS_IN_BRANCH = 20_000
# A word is a variant of a near word that is so many times as frequent.
RATIO = 10


def words(documents: DataFrame, text: str = "text", shortest: int = 1) -> DataFrame:
    """One row for each run of letters, in the column ``word`` beside the document's own, A-Z in lower case."""
    runs = F.regexp_extract_all(lower_ascii(whole_text(text)), F.lit(LETTERS), F.lit(0))
    return documents.withColumn("word", F.explode(F.filter(runs, lambda run: F.char_length(run) >= shortest)))


def letter_groups(counted: DataFrame) -> list[str]:
    """The letters of each level; the most common ones are on different levels."""
    letter = F.explode(F.split("word", "")).alias("letter")
    common = counted.select(letter).groupBy("letter").count().orderBy(F.desc("count"), "letter").limit(DEALT_LETTERS)
    letters = "".join(row.letter for row in common.collect())
    return [letters[level :: LEVELS - 1] for level in range(LEVELS - 1)]


def _shape(word: Column, groups: list[str]) -> Column:
    """The counts of all levels in one number, the first level in its highest bits."""
    left, shape = F.char_length(word), F.lit(0).cast("long")
    for letters in groups:
        count = F.char_length(word) - F.char_length(F.translate(word, letters, ""))
        left, shape = left - count, F.shiftleft(shape, BITS) + F.least(count, F.lit(MOST))
    return F.shiftleft(shape, BITS) + F.least(left, F.lit(MOST))


def _branch(depth: int) -> Column:
    return F.shiftright("shape", BITS * (LEVELS - depth))


def _depth(shaped: DataFrame) -> int:
    """How many levels lead to branches of bearable size."""
    for depth in range(1, LEVELS):
        if (shaped.groupBy(_branch(depth)).count().agg(F.max("count")).first()[0] or 0) <= WORDS_IN_BRANCH:
            return depth
    return LEVELS


def _visits(shaped: DataFrame, depth: int) -> DataFrame:
    """Each word in its own branch and in those that it reaches by spending some of its budget above them.

    Of two words whose counts differ, the one with the lower first count that
    differs looks for the other, so a deficit is only spent after a surplus.
    """
    level = [1 << (BITS * (depth - 1 - i)) for i in range(depth)]
    spent = [(0, 1, 1), *((up, 0, 1) for up in level)]
    spent += [(up - down, 0, 0) for i, up in enumerate(level) for down in level[i + 1 :]]
    moves = [F.struct(F.lit(m).cast("long").alias("by"), F.lit(s).alias("surplus"), F.lit(d).alias("deficit")) for m, s, d in spent]
    moved = shaped.select("word", "n", "shape", F.explode(F.array(*moves)).alias("move"))
    visits = moved.select("word", "n", "shape", (_branch(depth) + F.col("move.by")).alias("branch"), "move.surplus", "move.deficit")
    return visits.join(broadcast_if_small(shaped.select(_branch(depth).alias("branch")).distinct()), "branch", "left_semi")


class Leaf:
    """Words that share all counts, found by their first or last letters."""

    def __init__(self) -> None:
        self.words: list[tuple[str, int]] = []
        self._starts: dict[int, dict[str, list]] = {}
        self._ends: dict[int, dict[str, list]] = {}

    def near(self, word: str) -> Iterator[tuple[str, int]]:
        """The words that differ from ``word`` by one replaced or one additional letter.

        Such a word has the same first half or the same last one.
        """
        half = len(word) // 2
        start, end = word[:half], word[half:]
        for other in self._by(self._starts, half, slice(half)).get(start, ()):
            if one_edit(word, other[0]):
                yield other
        for other in self._by(self._ends, len(end), slice(-len(end), None)).get(end, ()):
            if other[0][:half] != start and one_edit(word, other[0]):
                yield other

    def _by(self, known: dict[int, dict[str, list]], size: int, part: slice) -> dict[str, list]:
        if size not in known:
            known[size] = defaultdict(list)
            for other in self.words:
                known[size][other[0][part]].append(other)
        return known[size]


def one_edit(word: str, other: str) -> bool:
    """Whether one replaced letter, or one put in, turns ``word`` into ``other``."""
    longer = len(other) - len(word)
    if word == other or longer not in (0, 1):
        return False
    at = next((i for i, (a, b) in enumerate(zip(word, other)) if a != b), len(word))
    return word[at + 1 - longer :] == other[at + 1 :]


def _leaves(trie: dict, counts: list[int], surplus: int, deficit: int) -> Iterator[tuple[Leaf, bool]]:
    """The leaves within the budget, depth first, and whether their counts are the same from here on."""
    open_nodes = [(trie, 0, surplus, deficit)]
    while open_nodes:
        node, level, up, down = open_nodes.pop()
        if level == len(counts):
            yield node, up == surplus and down == deficit
            continue
        count = counts[level]
        if count in node:
            open_nodes.append((node[count], level + 1, up, down))
        if up:
            if count + 1 in node:
                open_nodes.append((node[count + 1], level + 1, 0, down))
        elif down and count - 1 in node:
            open_nodes.append((node[count - 1], level + 1, 0, 0))


NEAR = "word string, n long, near string, near_n long"


def _search(depth: int):
    """The near pairs of one branch, each once."""
    shifts = [BITS * i for i in reversed(range(LEVELS - depth))]

    def search(rows: pa.Table) -> pa.Table:
        trie: dict = {} if shifts else Leaf()
        searches = defaultdict(list)
        columns = (rows.column(c).to_pylist() for c in ("word", "n", "shape", "surplus", "deficit"))
        for word, n, shape, surplus, deficit in zip(*columns):
            searches[shape, surplus, deficit].append((word, n))
        own = [(shape, found) for (shape, surplus, _), found in searches.items() if surplus]
        for shape, found in own:
            node = trie
            for shift in shifts:
                node = node.setdefault(shape >> shift & MOST, {} if shift else Leaf())
            node.words += found
        pairs = []
        for (shape, surplus, deficit), found in searches.items():
            for leaf, same in _leaves(trie, [shape >> shift & MOST for shift in shifts], surplus, deficit):
                for word, n in found:
                    for near, near_n in leaf.near(word):
                        # Words of equal counts look for each other; the first of them reports.
                        if not (same and surplus) or (len(word), word) < (len(near), near):
                            pairs.append((word, n, near, near_n))
        fields = [("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())]
        return pa.table({name: pa.array([p[i] for p in pairs], kind) for i, (name, kind) in enumerate(fields)})

    return search


def near_pairs(counted: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two of the given words (word, n) that are one edit apart, each pair once."""
    groups = letter_groups(counted)
    shaped = saved(counted.select("word", "n", _shape(F.col("word"), groups).alias("shape")), "word-shapes")
    depth = _depth(shaped)
    return _visits(shaped, depth).groupBy("branch").applyInArrow(_search(depth), NEAR)


def group_variants(occurrences: DataFrame, shortest: int = 7, least: int = 2, ratio: int = RATIO) -> DataFrame:
    """Every word with the word that it is a variant of, from one row (word) for each occurrence.

    Takes words of at least ``shortest`` code points and ``least``
    occurrences (n); nulls are left out.  ``n_near`` words are one edit away.
    ``form`` is the most frequent of them, of equally frequent ones the first
    by code points, if it is at least ``ratio`` times as frequent as the word,
    else null; ``form_n`` is its count.  ``root`` is where following the forms
    ends, the word itself if it has none.
    """
    counted = occurrences.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = saved(counted.where(F.col("n") >= least), "word-counts")
    ends = [F.struct(F.col(a).alias("word"), F.col(b).alias("near"), F.col(f"{b}_n" if b == "near" else "n").alias("near_n")) for a, b in (("word", "near"), ("near", "word"))]
    each = near_pairs(counted).select(F.inline(F.array(*ends)))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = each.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    formed = counted.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    formed = saved(formed, "word-forms")
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, root) one step up; each round doubles the steps.

    Counts grow from form to form by the ratio, so that chains are short.
    """
    while True:
        above = forms.select(F.col("word").alias("root"), F.col("root").alias("above"))
        further = forms.join(above, "root")
        if further.isEmpty():
            return forms
        forms = saved(forms.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root")), "word-roots")
