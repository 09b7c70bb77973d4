"""Spelling variants: words that differ by one letter, and the form that most writers use.

Neighbours are found on a trie that is stored as tables. A state says how far a word has been read, at which node of the
trie it stands, and that its one edit is spent; a level joins the states with the edges that carry on as the word does. Three
things keep the tables small:

* States without an edit lie on the word's own path, so they need no join: the first level starts from every place in the
  second half of a word and spends the edit there. Edits in the first half are found on a second trie, of the words read
  backwards.
* An edge spans several letters. The first level reads four, the first of them freely, so few wrong paths survive it; each
  later level reads twice as many as the last, so that a word of any length is read in a few levels.
* A letter that the other word has more is an edit of this one; a letter that it has less is found from the other side.

Nodes and edges are known by 64-bit hashes of their letters. Found pairs are compared letter by letter at the end, so a
chance collision costs a comparison and never a wrong or lost result.

Defined cases: null words and words shorter or rarer than asked for take no part; repeated words are counted. Words differ by
one inserted, deleted or replaced code point. Among forms equally common the first in code-point order counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.operators.shared import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPAN = 4  # letters that the first level reads
WORDS_PER_BATCH = 5_000
BASE = 0x9E3779B97F4A7C15
EDGES = "key long, letter int, ended boolean, child long"
STATES = "key long, word_id long, letter int, place int"


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of letters of the whole texts, A-Z in lower case."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, CAPITALS.lower()))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class Paths:
    """Hashes of any stretch of letters of many words, read forwards or backwards."""

    def __init__(self, words: list[str], backwards: bool):
        self.side = np.uint64(backwards)
        self.lengths = np.array([len(w) for w in words], np.int64)
        text = "".join([w[::-1] for w in words] if backwards else words)
        self.letters = np.append(np.frombuffer(text.encode("utf-32-le"), "<u4"), 0).astype(np.uint64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        longest = int(self.lengths.max(initial=0)) + 1
        powers, self.undo = (np.append(np.uint64(1), np.full(longest, b, np.uint64)).cumprod(dtype=np.uint64)
                             for b in (BASE, pow(BASE, -1, 1 << 64)))
        place = np.arange(len(text)) - np.repeat(self.starts, self.lengths)
        self.sums = np.append(np.uint64(0), (_mixed(self.letters[:-1] + np.uint64(1)) * powers[place]).cumsum(dtype=np.uint64))

    def places(self, first: np.ndarray, behind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word, place) for the places of each word from ``first`` up to, not including, ``behind``."""
        counts = np.maximum(behind - first, 0)
        word = np.repeat(np.arange(len(counts)), counts)
        return word, np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts - first, counts)

    def read(self, word: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the letters from ``start`` to ``stop``, the same wherever they stand."""
        start, stop = np.minimum(start, self.lengths[word]), np.minimum(stop, self.lengths[word])
        at = self.starts[word]
        return (self.sums[at + stop] - self.sums[at + start]) * self.undo[start]

    def key(self, node: np.ndarray, word: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of a node with the letters that lead on from it, and whether the word ends with them."""
        ends = (stop >= self.lengths[word]).astype(np.uint64)
        return _mixed(_mixed(node + self.side) + self.read(word, start, stop) * np.uint64(4) + ends).view(np.int64)

    def letter(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The letter at a place, 0 behind the word's end."""
        return np.where(place < self.lengths[word], self.letters[self.starts[word] + place], 0).astype(np.int32)


def first_states(paths: Paths, ids: np.ndarray) -> Iterator[list[np.ndarray]]:
    """States after the edit: a letter replaced, or one that the other word has more, at each place of the second half."""
    half = (paths.lengths + paths.side.astype(np.int64)) // 2
    for more in (0, 1):
        word, place = paths.places(half, paths.lengths + more)
        behind = place + SPAN - more
        node = paths.read(word, np.zeros_like(place), place)
        yield [paths.key(node, word, place + 1 - more, behind), ids[word], paths.letter(word, place), behind.astype(np.int32)]


def edges(paths: Paths, ids: np.ndarray, span: int, skipped: int) -> Iterator[list[np.ndarray]]:
    """Edges of ``span`` letters. On the first level (``skipped`` is 0) their first letter is free."""
    free = skipped == 0
    word, place = paths.places((paths.lengths - 1 + paths.side.astype(np.int64)) // 2 + skipped, paths.lengths)
    zero, behind = np.zeros_like(place), place + span
    ended = behind >= paths.lengths[word]
    child = np.where(ended, ids[word], paths.read(word, zero, behind).view(np.int64))
    letter = paths.letter(word, place) if free else zero.astype(np.int32)
    yield [paths.key(paths.read(word, zero, place), word, place + free, behind), letter, ended, child]


def _made(words: DataFrame, make: Callable, schema: str) -> DataFrame:
    """Rows that ``make`` draws from the words, read in both directions."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            for k in range(0, batch.num_rows, WORDS_PER_BATCH):
                part = batch.slice(k, WORDS_PER_BATCH)
                ids, texts = part.column(0).to_numpy(), part.column(1).to_pylist()
                for backwards in (False, True):
                    for columns in make(Paths(texts, backwards), ids):
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return words.select("word_id", "word").mapInArrow(rows, schema)


def _later_states(words: DataFrame, frontier: DataFrame, span: int) -> DataFrame:
    """States that go on: the key of the next ``span`` letters of their word, from the node where they stand."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, place, node = (batch.column(i) for i in range(4))
            columns = []
            for backwards in (False, True):
                paths = Paths(texts.to_pylist(), backwards)
                word, at = np.arange(batch.num_rows), place.to_numpy().astype(np.int64)
                columns.append(paths.key(node.to_numpy().view(np.uint64), word, at, at + span))
            for key in columns:  # a node of the other trie meets no edge
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), ids, pa.array(np.full(len(key), -1, np.int32)), pa.array((at + span).astype(np.int32))],
                    ["key", "word_id", "letter", "place"])

    return frontier.join(words, "word_id").select("word_id", "word", "place", "child").mapInArrow(rows, STATES)


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, b), a < b: ids of words that are likely one edit apart, and of all that are. ``words``: word_id, word."""
    span, skipped = SPAN, 0
    states, found = _made(words, first_states, STATES), None
    while True:
        ways = _made(words, lambda paths, ids: edges(paths, ids, span, skipped), EDGES).groupBy("key").agg(
            F.collect_set(F.struct("letter", "ended", "child")).alias("ways"))  # as many as there are letters, at most
        level = materialize(states.join(ways, "key").select("word_id", "place", "letter", F.explode("ways").alias("way"))
                            .filter(F.col("way.letter") != F.col("letter")).select("word_id", "place", "way.ended", "way.child"))
        ended = level.filter("ended and word_id != child").select(
            F.least("word_id", "child").alias("a"), F.greatest("word_id", "child").alias("b"))
        found = ended if found is None else found.unionByName(ended)
        frontier = level.filter("not ended")
        if frontier.isEmpty():
            return found.distinct()
        span, skipped = 2 * span, skipped + span
        states = _later_states(words, frontier, span)


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root): follow (word, form) to the last form. A form is ten times as common, so chains are short."""
    forms = materialize(forms)
    on, state = forms.select(F.col("word").alias("root"), F.col("form").alias("next")), forms.select("word", F.col("form").alias("root"))
    while True:
        step = materialize(state.join(on, "root", "left"))
        state = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.filter("next is not null").isEmpty():
            return state


def spelling_variants(words: DataFrame, length: int = 7, count: int = 2, ratio: int = 10) -> DataFrame:
    """Per word (column ``word``, one row per occurrence) its count, near words, common form and root.

    A word's ``form`` is its most frequent near word if that is at least ``ratio`` times as frequent; ``root`` is the end of
    the chain of forms. Words of fewer code points than ``length`` or fewer occurrences than ``count`` take no part.
    """
    counted = (words.filter(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= count))
    counted = materialize(counted).withColumn("word_id", F.monotonically_increasing_id())
    counted = materialize(counted)

    def side(name: str) -> DataFrame:
        return counted.select(F.col("word_id").alias(name), F.struct("word", "n").alias(f"{name}_word"))

    pairs = near_pairs(counted.select("word_id", "word")).join(side("a"), "a").join(side("b"), "b").filter(
        F.levenshtein("a_word.word", "b_word.word", 1) == 1)

    def both(one: str, other: str) -> Column:
        return F.struct(F.col(one).alias("word_id"), (-F.col(f"{other}_word.n")).alias("less"), F.col(f"{other}_word.word").alias("word"))

    near = pairs.select(F.explode(F.array(both("a", "b"), both("b", "a"))).alias("p")).groupBy("p.word_id").agg(
        F.count("*").alias("n_near"), F.min(F.struct("p.less", "p.word")).alias("top"))
    known = F.coalesce(-F.col("top.less") >= ratio * F.col("n"), F.lit(False))
    formed = materialize(counted.join(near, "word_id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(known, F.col("top.word")).alias("form"),
        F.when(known, -F.col("top.less")).alias("form_n")))
    roots = with_roots(formed.filter("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
