"""Mixing sources to target weights by capped water-filling.

A mix asks for a number of words, shared among the sources by weight. A small source with a large weight would have to be
repeated too often, so no source gives more than ``max_epochs`` times its own words: such sources are clamped there and
what they could not take goes to the others by weight, again and again until none is above its cap. The sources sorted by
cap over weight clamp in that order, so running sums find the end of this process in one pass over the source table.

A source's target is then met by whole repetitions of all its documents and one partial repetition: documents in an order
seeded by their id, until their words reach what is missing. The running sum is taken over hash buckets, then inside
the one bucket where the target falls, so no task sorts a whole source, however large.

Sizes are words, runs of anything but ASCII white space. Defined cases: documents without text or words have size 0,
and appear in the partial repetition like any other. Rows without a source form a source of their own, which comes last.
Rows that share an id and a text are taken or left together. Without documents the mix is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm import tables
from retentio.llm.joins import broadcast_if_small
from retentio.operators.shared import materialize

WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in code point order, repeating
SHARE = 1.5  # words of the mix, as a share of all words
MAX_EPOCHS = 2.0
BUCKETS = 65536
SEED = 20


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 without text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_sizes(sized: DataFrame) -> DataFrame:
    """Words of each source, with its place in code point order from 0 (rows without a source last)."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row a source: the vocabulary of sources, not of documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("place", place)


def water_fill(sources: DataFrame, total: Column, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target``: its share of ``total`` by ``weight``, at most ``max_epochs`` times its size.

    ``sources`` has one row a source with ``source_size`` and a positive ``weight``. When all caps together are below
    the total, every source gets its cap.
    """
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = max_epochs * F.col("source_size")
    level = F.greatest(total - F.coalesce(F.sum(cap).over(before), F.lit(0.0)), F.lit(0.0)) / F.sum("weight").over(onwards)
    # Past the first source that is not clamped the running level only falls, so the highest one left is the answer.
    clamped = F.col("_level") * F.col("weight") >= cap
    levels = sources.withColumn("_level", level)
    final = F.max(F.when(~clamped, F.col("_level"))).over(Window.partitionBy())
    return (levels.withColumn("_final", final)
                  .withColumn("target", F.when(clamped | F.col("_final").isNull(), cap)
                              .otherwise(F.col("_final") * F.col("weight")))
                  .drop("_level", "_final"))


def with_sizes(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with its words as ``size`` and a seeded pseudo-random place ``_order``."""
    return docs.withColumns({"size": n_words(F.col("text")), "_order": F.xxhash64(F.col("doc_id"), F.lit(seed))})


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per source its ``source_size``, ``target`` and how its documents fill it, for ``apply_mix``.

    ``sized`` has ``source``, ``size`` and ``_order``, and is read several times.
    """
    sources = source_sizes(sized)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(
        water_fill(sources.withColumn("weight", weight), total, max_epochs)
        .select(F.col("source").alias("_source"), "source_size", "target", whole.alias("_whole"))
        .withColumn("_missing", F.col("target") - F.col("_whole") * F.col("source_size")))
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    # Words before each bucket of the seeded order, then before each document of the bucket where the target falls.
    in_order = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("_before") + F.col("_words") >= F.col("_missing")
    edges = materialize(
        sized.groupBy("source", bucket().alias("_bucket")).agg(F.sum("size").alias("_words"))
             .withColumn("_before", F.coalesce(F.sum("_words").over(in_order), F.lit(0)))
             .join(broadcast_if_small(targets), same_source)
             .filter((F.col("_before") < F.col("_missing")) & reached)
             .select("_source", "_missing", "_before", F.col("_bucket").alias("_edge")))
    inside = Window.partitionBy("_source").orderBy("_order")
    lasts = (sized.join(broadcast_if_small(edges), same_source & (bucket() == F.col("_edge")))
                  .withColumn("_up_to", F.col("_before") + F.sum("size").over(inside))
                  # A document is taken when that brings the words nearer to the target.
                  .filter(F.col("_up_to") - F.col("size") / 2 <= F.col("_missing"))
                  .groupBy(F.col("_source").alias("_of"), "_edge").agg(F.max("_order").alias("_last")))
    edge_of = edges.select(F.col("_source").alias("_at"), "_edge")
    return materialize(targets.join(edge_of, F.col("_source").eqNullSafe(F.col("_at")), "left")
                              .join(lasts.drop("_edge"), F.col("_source").eqNullSafe(F.col("_of")), "left")
                              .drop("_missing", "_at", "_of"))


def bucket() -> Column:
    return F.pmod("_order", F.lit(BUCKETS))


def apply_mix(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies``: how often the mix holds each document."""
    partly = F.col("_edge").isNotNull() & ((bucket() < F.col("_edge")) | (
        (bucket() == F.col("_edge")) & (F.col("_order") <= F.col("_last"))))
    return (sized.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("_source")))
                 .withColumn("copies", (F.col("_whole") + F.coalesce(partly, F.lit(False)).cast("int")).cast("int"))
                 .drop("_order", "_source", "_whole", "_edge", "_last"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target."""
    sized = materialize(with_sizes(tables.documents(spark, folder)).select("doc_id", "source", "size", "_order"))
    return apply_mix(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
