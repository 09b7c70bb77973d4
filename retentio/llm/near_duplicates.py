"""Near-duplicate texts: documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

The steps, each a Spark job over what the one before left:

1. Every text becomes a shingle set, its digest and a MinHash signature. Texts with equal sets form a class, and only one
   of each class goes on, however many copies there are.
2. The classes are posted under each coordinate-value pair of their signatures. Two sets as similar as asked for agree in
   as many of the ``COORDINATES`` as ``least_matches`` says (all but about one in 100,000 such pairs). So of a class's pairs that occur elsewhere
   at all, sorted rarest first, one fewer than that can be skipped, the most frequent ones: a partner must show up in the rest. Classes without
   near copies mostly drop out here, and frequent pairs, such as those of shared passages, are the ones skipped.
3. Every posting list has a centre: the class with most coordinates that occur elsewhere, since changed words leave pairs
   of their own and an original has none. All others of the list are compared with it, which joins most of a group of near copies.
4. What a centre leaves apart is compared among the classes that met it, in blocks of bounded size, so that a task never holds
   a whole group and no pairs are written but links. Links are then closed to connected components.

Both comparisons count collisions first, on two bits of each coordinate: these agree wherever the coordinates do, and by chance in
a quarter of the others, so no pair above the threshold is lost and few others stay. Full sets are made only for classes with
such a partner, and they decide.

Defined cases: missing texts and texts without words have empty sets and stand alone. Rows that share an id are one document
if their texts are equal, else their sets link to one id. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import tables
from retentio.llm.filters import KeyFilter
from retentio.llm.joins import broadcast_if_small
from retentio.llm.shingles import coordinate_keys, shingle_set, signature
from retentio.llm.steps import materialize
from retentio.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
COORDINATES = 48
MISSED = 2e-5  # share of the pairs exactly at the limit that may agree in too few coordinates
BLOCK_ROWS, BLOCK_SHINGLES = 512, 1 << 19  # about as much of a group as a block holds
SKETCH_ROWS = 4096  # the same for sketches
BUNDLE_ROWS = 1 << 16  # sketches that a task compares at a time, in many groups
COLUMNS = 4096  # shingles compared at a time
SETS = "doc_id long, n_shingles long, digest binary, signature array<long>"


def least_matches(similarity: int) -> int:
    """Coordinates in which all but a share ``MISSED`` of the pairs of this similarity (in percent) agree."""
    share, missed = similarity / 100, 0.0
    for matches in range(COORDINATES):
        missed += math.comb(COORDINATES, matches) * share**matches * (1 - share) ** (COORDINATES - matches)
        if missed > MISSED:
            return max(matches, 1)
    return COORDINATES


def shingle_table(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size, digest and signature of its shingle set; no digest for an empty set."""
    keys = coordinate_keys(COORDINATES)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(signature(found, keys).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "signature"])

    return docs.select("doc_id", "text").mapInArrow(describe, SETS)


def posting_lists(classes: DataFrame, matches: int) -> DataFrame:
    """(pair, doc_id, n_found): where each class must meet its near copies, without the most frequent of its pairs.

    ``n_found`` is the number of its pairs that other classes have too.
    """
    elements = classes.select("doc_id", F.explode("signature").alias("pair"))
    shared = elements.groupBy("pair").agg(F.count("*").alias("n")).filter("n > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "pair")))
    return (elements.join(shared, "pair").groupBy("doc_id").agg(rarest_first.alias("found"))
                    .filter(F.size("found") >= matches)
                    .select("doc_id", F.size("found").alias("n_found"),
                            F.explode(F.expr(f"slice(found, 1, size(found) - {matches - 1})")).alias("posted"))
                    .select("posted.pair", "doc_id", "n_found"))


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those (a, b) whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - common
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
                 .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
                 .filter(100 * common >= similarity * either).select("a", "b"))


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the documents in ``ids``; their texts are found by a filter of fixed size first."""
    wanted = KeyFilter.of(ids, "doc_id")

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = wanted.keep(batch.slice(k, 1000), 0)
                found = [shingle_set(t.as_py(), words).view(np.int64) for t in part.column(1).cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(gather, "doc_id long, shingles array<long>").join(
        broadcast_if_small(ids, 1 << 20), "doc_id", "left_semi")  # the sets are far larger than the ids


def _sketch_bits(bit: int) -> Column:
    """One bit of each coordinate of a signature, as a number."""
    return F.expr(f"aggregate(transform(signature, (x, i) -> shiftleft(shiftright(x, {bit}) & 1L, i)), 0L, (a, x) -> a | x)")


def partners(similarity: int):
    """A function that finds the rows whose sketch and size leave room for a link to another label in their cell."""
    matches = least_matches(similarity)

    def compare(table: pa.Table) -> pa.Table:
        columns = [table[c].to_numpy() for c in ("cell", "n_shingles", "low", "high", "label")]
        order = np.lexsort((columns[1], columns[0]))
        cell, size, low, high, label = (c[order] for c in columns)
        found = np.zeros(len(order), bool)
        # Each row meets those after it, nearest first, until one is too large or of the next cell.
        row, step = np.arange(len(order)), 0
        while len(row):
            step += 1
            row = row[row + step < len(order)]
            row = row[(cell[row] == cell[row + step]) & (100 * size[row] >= similarity * size[row + step])]
            other = row + step
            apart = np.bitwise_count((low[row] ^ low[other]) | (high[row] ^ high[other]))
            close = (apart <= COORDINATES - matches) & (label[row] != label[other])
            found[row[close]] = found[other[close]] = True
        return table.select(["centre", "doc_id"]).take(pa.array(order[found]))

    return compare


def common_sizes(sets: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many elements each set of ``left`` (row numbers) shares with each of ``right``."""
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy(zero_copy_only=False))
    _, code, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    rows, code = rows[times[code] > 1], place[code[times[code] > 1]]
    order = np.argsort(code, kind="stable")
    rows, code = rows[order], code[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS):
        part = slice(*np.searchsorted(code, (first, first + COLUMNS)))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[rows[part], code[part] - first] = 1
        common += has[left] @ has[right].T
    return common


def block_links(similarity: int):
    """A function that finds the links between two blocks of a group, one for each two labels."""
    matches = least_matches(similarity)

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, label = table["block"].to_numpy(), table["label"].to_numpy()
        sets = table["shingles"].combine_chunks()
        size = sets.value_lengths().to_numpy(zero_copy_only=False)
        marks = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        left, right = (np.flatnonzero(block == k.as_py()) for k in key[1:])
        hits = np.zeros((len(left), len(right)), np.uint8)
        for k in range(COORDINATES):
            hits += marks[left, k][:, None] == marks[right, k]
        kept = (hits >= matches) & (label[left][:, None] != label[right])
        left, right, kept = left[kept.any(1)], right[kept.any(0)], kept[kept.any(1)][:, kept.any(0)]
        if kept.any():
            common = common_sizes(sets, left, right)
            kept &= 100 * common >= similarity * (size[left][:, None] + size[right] - common)
        one, other = np.nonzero(kept)
        one, other = left[one], right[other]
        _, first = np.unique(np.stack([label[one], label[other]]), axis=1, return_index=True)
        ids = table["doc_id"].to_numpy()
        return pa.table({"a": ids[one[first]], "b": ids[other[first]]})

    return compare


def dealt(groups: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of the groups in ``mixed`` (centre, blocks), once for each two blocks (one, other) that they are compared in."""
    return (groups.join(broadcast_if_small(mixed), "centre")
                  .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
                  .withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
                  .withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")}).drop("blocks", "with"))


def open_members(groups: DataFrame, similarity: int) -> DataFrame:
    """(centre, doc_id) of the members that may be linked to one of another label in their group.

    ``groups`` holds (centre, doc_id, label, n_shingles, low, high). Small groups are compared many at a time.
    """
    blocks = F.ceil(F.count("*") / SKETCH_ROWS).cast("int")
    mixed = materialize(groups.groupBy("centre").agg(blocks.alias("blocks"), F.count("*").alias("n"), F.min("label").alias("least"),
                                                     F.max("label").alias("most")).filter("least < most").select("centre", "blocks", "n"))
    bundles = mixed.agg(F.sum(F.col("blocks") * F.col("n"))).first()[0] or 0
    cells = dealt(groups, mixed.drop("n")).withColumn("cell", F.xxhash64("centre", "one", "other")).drop("block", "one", "other")
    return (cells.groupBy(F.pmod("cell", F.lit(bundles // BUNDLE_ROWS + 1)).alias("bundle"))
                 .applyInArrow(partners(similarity), "centre long, doc_id long").distinct())


def links_in_groups(groups: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between members of different labels that share a group.

    ``groups`` holds (centre, doc_id), ``members`` one row per document with its size, signature and full set. Each group is dealt into
    blocks, and each two of its blocks are compared in a task of their own.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    mixed = materialize(groups.join(members.select("doc_id", "n_shingles"), "doc_id").groupBy("centre").agg(blocks.alias("blocks")))
    return (dealt(groups, mixed).join(members, "doc_id").groupBy("centre", "one", "other")
                                .applyInArrow(block_links(similarity), "a long, b long"))


def class_links(docs: DataFrame, classes: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links (a, b) between classes that, closed to components, join all classes that are similar enough."""
    # Different sets of up to three shingles are never that similar.
    smallest = -(-similarity // (100 - similarity))
    matches = least_matches(similarity)
    lists = materialize(posting_lists(classes.filter(F.col("n_shingles") >= smallest), matches))
    members = materialize(lists.join(classes.select("doc_id", "n_shingles", _sketch_bits(0).alias("low"), _sketch_bits(1).alias("high")),
                                     "doc_id"))
    centre = F.struct((-F.col("n_found")).alias("order"), F.col("doc_id").alias("id"), "n_shingles", "low", "high")
    centres = members.groupBy("pair").agg(F.min(centre).alias("c"), F.count("*").alias("n")).filter("n > 1").select("pair", "c")
    close = F.expr(f"bit_count((low ^ c.low) | (high ^ c.high)) <= {COORDINATES - matches} and "
                   f"100 * least(n_shingles, c.n_shingles) >= {similarity} * greatest(n_shingles, c.n_shingles)")
    met = materialize(members.join(centres, "pair").filter("doc_id != c.id")
                             .select(F.col("c.id").alias("centre"), "doc_id", "n_shingles", "low", "high", close.alias("close")).distinct())
    pairs = met.filter("close").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    links = materialize(confirmed(pairs, materialize(shingle_sets(docs, ids, words)), similarity))
    # A class takes the least centre that it is linked to as its label: equal labels always hang together.
    labels = materialize(links.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("label")))
    label = F.coalesce("label", "doc_id").alias("label")
    groups = met.join(broadcast_if_small(labels, 1 << 20), "doc_id", "left").select(
        "centre", "doc_id", label, "n_shingles", "low", "high")
    left = materialize(open_members(groups, similarity))
    ids = materialize(left.select("doc_id").distinct())
    labelled = (classes.join(labels, "doc_id", "left").select("doc_id", label, "n_shingles", "signature")
                       .join(materialize(shingle_sets(docs, ids, words)), "doc_id"))
    return links.unionByName(links_in_groups(left, labelled, similarity))


def with_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Each node's component, its own id where it is linked to nothing."""
    return (nodes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                 .select("doc_id", F.coalesce("component", "doc_id").alias("label")))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) the least id of its group, itself included, and whether it is that one."""
    table = materialize(shingle_table(docs, words))
    classes = materialize(table.filter("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("class"), F.min_by("signature", "doc_id").alias("signature"), F.first("n_shingles").alias("n_shingles")))
    links = class_links(docs, classes.withColumnRenamed("class", "doc_id"), words, similarity)
    components = with_labels(classes.select(F.col("class").alias("doc_id")).distinct(), connected_components(links, "a", "b"))
    groups = materialize(classes.select("digest", F.col("class").alias("doc_id")).join(components, "doc_id")
                                .select("digest", F.col("label").alias("component_id")))
    return (table.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
                 .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
                 .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by word pairs, each with the document that stays."""
    return near_duplicate_groups(tables.documents(spark, folder), words=2)
