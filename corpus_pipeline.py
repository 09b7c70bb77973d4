"""The corpus pipeline: from raw documents to files of token ids.

Each stage takes the session, the documents that the stage before it left, and the folder of input tables, and
returns a DataFrame. ``run`` writes each stage's result as Parquet and gives it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import contamination, mixing, near_duplicates, tables, token_files, toxicity
from retentio.operators.shared import materialize
from retentio.session import scratch_path

COLUMNS = [f.name for f in tables.DOCUMENTS.fields]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic."""
    model = toxicity.train_on(docs, tables.labels(spark, sf_dir))
    return toxicity.with_toxicity(docs.select(*COLUMNS), model).filter("toxicity < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the least id. Documents without an id all stay."""
    groups = near_duplicates.near_duplicate_groups(docs.filter("doc_id is not null"))
    return docs.select(*COLUMNS).join(groups.filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    found = contamination.contamination(docs, tables.benchmark(spark, sf_dir))
    return docs.select(*COLUMNS).join(found.filter("contaminated").select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    sized = mixing.with_sizes(docs.select(*COLUMNS))
    plan = mixing.plan_mix(materialize(sized.select("source", "size", "_order")))
    return (mixing.apply_mix(sized, plan).filter("copies > 0")
                  .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token id files of the mixed corpus; lists each document's place in them."""
    manifest = token_files.write_token_files(docs, scratch_path(spark, "token-ids"),
                                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(manifest)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, with every intermediate result on shared storage."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
