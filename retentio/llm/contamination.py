"""Benchmark decontamination with a distributed positional inverted index.

An item's windows are its runs of ``WINDOW`` words (a shorter item is one window). A document is hit where a window
occurs in it word for word. A run that agrees in at least ``NEAR`` of the window's words, each in its place, but not in all,
is a proximity match; words beyond an end of the text count as changed. Words are runs of letters, digits and non-ASCII
characters, with A to Z in lower case.

1. The index is a table of parts. Each part holds some documents' posting lists: for every word, the places where it stands.
   All words are posted, so one index serves any benchmark.
2. In each part a window's words are taken from the rarest on. Each place on the first word's list, shifted by the word's
   place in the window, is a run that may match. It is looked up on the next words' lists, shifted likewise, until more words
   are missing than may have changed. Where n words may have changed, the n next rarest words start runs too, so that none
   is missed.
3. Parts are searched where they lie: no list is shuffled, and a common word or passage burdens no single task. The windows
   reach the tasks in blocks of ``WINDOWS_AT_ONCE``.

Defined cases: missing texts, and texts without such words, have no words and no hits; so do items. Items that repeat each
count under their own id. Each row of the documents is matched by itself, also where ids repeat or are missing. Other columns
are not read. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm import tables
from retentio.llm.joins import broadcast_if_small
from retentio.operators.shared import materialize

WINDOW = 13
NEAR = 0.75
PART_BYTES = 1 << 22  # of text, from which a part of the index is full
WINDOWS_AT_ONCE = 100_000
RUNS_AT_ONCE = 1 << 20
HIT_PERCENT = 5  # of a document's words, from which it counts as contaminated

# Bytes of words stay, A to Z become lower case, all others part words.
_WORDS = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32
               for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text."""
    return (text or b"").translate(_WORDS).split()


def word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def window_table(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, window, words): the distinct windows of each item, under a hash and as word keys."""
    schema = pa.schema([("item_id", pa.int64()), ("window", pa.int64()), ("words", pa.list_(pa.int64()))])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                words = words_of(text)
                runs = {tuple(words[i:i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()
                rows += [{"item_id": item, "window": word_key(b" ".join(run)), "words": [word_key(w) for w in run]}
                         for run in sorted(runs)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return items.select("item_id", "text").mapInArrow(cut, "item_id long, window long, words array<long>")


def posting_lists(texts: list[list[bytes]], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct words in order, where each one's list ends, and the lists, one after the other.

    Places count through all texts, with ``gap`` free ones before each text.
    """
    sizes = [len(words) for words in texts]
    coded = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
    keys = np.fromiter(map(word_key, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
    rank = np.empty(len(keys), np.int32)
    rank[np.argsort(keys)] = np.arange(len(keys), dtype=np.int32)
    word = rank[coded.indices.to_numpy()]
    places = np.arange(len(word)) + gap * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    ends = np.cumsum(np.bincount(word, minlength=len(keys)))
    return np.sort(keys), ends.astype(np.int32), places[np.argsort(word, kind="stable")].astype(np.int32)


def positional_index(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(part, doc_ids, sizes, words, ends, places): posting lists of all words of the documents, part by part.

    ``sizes`` are the documents' numbers of words; see ``posting_lists`` for the last three.
    """
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("words", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int32())), ("places", pa.list_(pa.int32()))])

    def part_of(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        columns = [ids, [len(words) for words in texts], *posting_lists(texts, window)]
        return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, schema)], schema=schema)

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, filled = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                text = text.as_py() or b""
                ids.append(doc)
                texts.append(words_of(text))
                filled += len(text) + 100
                if filled >= PART_BYTES:
                    yield part_of(ids, texts)
                    ids, texts, filled = [], [], 0
        if ids:
            yield part_of(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(
        post, "doc_ids array<long>, sizes array<int>, words array<long>, ends array<int>, places array<int>"
    ).withColumn("part", F.monotonically_increasing_id())


def matching_runs(words: np.ndarray, ends: np.ndarray, places: np.ndarray, windows: np.ndarray,
                  changes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that differ from a window in at most ``changes`` words: row of the window, first place, and equal words.

    ``windows`` has one row of word keys for each window, all of one length. The lists are those of ``posting_lists``.
    """
    length = windows.shape[1]
    term = np.searchsorted(words, windows)
    term[np.append(words, 0)[term] != windows] = len(words)  # a word that no text has: its list is empty
    counts = np.append(np.diff(ends, prepend=0), 0)
    possible = np.flatnonzero((term < len(words)).sum(1) >= length - changes)
    order = np.argsort(counts[term[possible]], axis=1, kind="stable")  # rarest first
    term = np.take_along_axis(term[possible], order, 1)
    span = int(places.max(initial=0)) + length + 1
    listed = np.repeat(np.arange(len(words)), counts[:-1]) * span + places

    def stands(row: np.ndarray, start: np.ndarray, k: int) -> np.ndarray:
        """Whether the k-th rarest word of the windows has its place in these runs on its list."""
        wanted = term[row, k] * span + start + order[row, k]
        return listed[np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)] == wanted

    found = [(np.empty(0, np.int64),) * 3]
    for first in range(changes + 1):
        total = np.cumsum(counts[term[:, first]])
        cuts = np.searchsorted(total, np.arange(RUNS_AT_ONCE, total[-1] if len(total) else 0, RUNS_AT_ONCE))
        for rows in np.split(np.arange(len(term)), np.unique(cuts)):
            size = counts[term[rows, first]]
            row = np.repeat(rows, size)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            start = places[np.append(ends, 0)[term[row, first]] - counts[term[row, first]] + nth] - order[row, first]
            same = np.ones(len(row), np.int64)
            for k in range(first + 1, length):
                same += stands(row, start, k)
                keep = same + length - 1 - k >= length - changes
                row, start, same = row[keep], start[keep], same[keep]
            for k in range(first):  # a run with a rarer word in place was found from that one
                keep = ~stands(row, start, k)
                row, start, same = row[keep], start[keep], same[keep]
            found.append((possible[row], start, same))
    return tuple(np.concatenate(c) for c in zip(*found))


def matches(index: DataFrame, windows: DataFrame, window: int = WINDOW, near: float = NEAR) -> DataFrame:
    """(part, doc, doc_id, item_id, start, length, exact) of the phrase and proximity matches, as far as they lie inside the
    text; ``doc`` is the document's number in its part."""
    schema = pa.schema([("part", pa.int64()), ("doc", pa.int32()), ("doc_id", pa.int64()), ("window", pa.int64()),
                        ("start", pa.int32()), ("length", pa.int32()), ("exact", pa.bool_())])

    def search(block: pa.Table) -> DataFrame:
        names = block.column("window").to_numpy()
        runs = block.column("words").to_pylist()
        lengths = np.array([len(r) for r in runs], np.int64)
        groups = [(names[lengths == n], np.array([r for r in runs if len(r) == n], np.int64)) for n in np.unique(lengths)]

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    part, ids, sizes, words, ends, places = (c[i] for c in batch.columns)
                    sizes, words, ends, places = (c.values.to_numpy() for c in (sizes, words, ends, places))
                    end = np.cumsum(sizes + window)
                    for name, keys in groups if len(words) else []:
                        length = keys.shape[1]
                        row, start, same = matching_runs(words, ends, places, keys, length - math.ceil(near * length))
                        doc = np.searchsorted(end, start, "right")
                        begin = end[doc] - sizes[doc]
                        inside = np.maximum(start, begin)
                        columns = [np.full(len(row), part.as_py()), doc, ids.values.take(pa.array(doc)), name[row], inside - begin,
                                   np.minimum(start + length, end[doc]) - inside, same == length]
                        yield pa.RecordBatch.from_arrays(
                            [c if isinstance(c, pa.Array) else pa.array(c.astype(f.type.to_pandas_dtype()), f.type)
                             for c, f in zip(columns, schema)], schema=schema)

        return index.select("part", "doc_ids", "sizes", "words", "ends", "places").mapInArrow(
            find, "part long, doc int, doc_id long, window long, start int, length int, exact boolean")

    texts = materialize(windows.select("window", "words").dropDuplicates(["window"]))
    blocks = max(1, math.ceil(texts.count() / WINDOWS_AT_ONCE))
    found = reduce(DataFrame.unionAll, [search(texts.filter(F.pmod("window", F.lit(blocks)) == b).toArrow()) for b in range(blocks)])
    owners = materialize(windows.select("window", "item_id").distinct())
    return found.join(broadcast_if_small(owners), "window").drop("window")


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, near: float = NEAR) -> tuple[DataFrame, DataFrame]:
    """All matches of ``items`` in ``docs`` (see ``matches``), and (part, doc, doc_id, n_words) of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; ``items`` has ``item_id`` and ``text``.
    """
    index = materialize(positional_index(docs, window))
    sizes = (index.select("part", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("doc", "of"))
                  .select("part", "doc", F.col("of.doc_ids").alias("doc_id"), F.col("of.sizes").cast("long").alias("n_words")))
    return materialize(matches(index, materialize(window_table(items, window)), window, near)), sizes


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: its words, those inside any occurrence of a window, and the items these belong to.

    ``near_items`` are the further items, of which the document holds proximity matches only.
    """
    found, sizes = benchmark_matches(docs, items, window)
    exact = found.filter("exact")
    before = Window.partitionBy("part", "doc").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    new = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    hits = (exact.select("part", "doc", "start", "length").distinct().withColumn("new", new)
                 .groupBy("part", "doc").agg(F.sum("new").alias("n_hit")))
    items_hit = found.groupBy("part", "doc").agg(F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("items"),
                                                 F.collect_set("item_id").alias("all_items"))
    none = F.array().cast("array<bigint>")
    return (sizes.join(items_hit.join(hits, ["part", "doc"], "left"), ["part", "doc"], "left")
                 .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                         F.coalesce("items", none).alias("items"),
                         F.coalesce(F.sort_array(F.array_except("all_items", "items")), none).alias("near_items"))
                 .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= HIT_PERCENT * F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how much of them, a digest of the items, and the items nearly met."""
    found = contamination(tables.documents(spark, folder), tables.benchmark(spark, folder))
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated", "near_items")
