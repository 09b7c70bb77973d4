"""What each stage of the corpus pipeline keeps."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, sentences):
    """Small labels and benchmark tables; the rude words are made up for the test."""
    root = tmp_path_factory.mktemp("tables")
    rude = {i: i % 2 for i in range(1, 601)}
    spark.createDataFrame([(i, 1, t) for i, t in rude.items()], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, sentences(901, 30))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def _kept(stage, spark, docs, folder):
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.columns == corpus_pipeline.COLUMNS
    return sorted((r.doc_id for r in out.collect()), key=lambda i: (i is None, i))


def _with_unnumbered(docs, text="entirely other words"):
    """The documents and one more that has no id."""
    return docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit(text)}))


def test_toxic_documents_go(spark, documents, folder, sentences):
    vocabulary, draw = sentences(0, 300).split(), random.Random(1)
    texts = [" ".join(draw.choices(vocabulary, k=40) + ["grobzak", "vuilbek", "rotkop", "snotneus"] * 3 * (i % 2)) for i in range(1, 601)]
    kept = _kept("toxicity", spark, _with_unnumbered(documents(texts), texts[1]), folder)
    assert kept == [*range(2, 601, 2), None]


def test_one_of_each_group_of_copies_stays(spark, documents, folder, sentences):
    text = sentences(1, 200)
    docs = _with_unnumbered(documents([text, sentences(2, 50), text.upper(), text + " more", None, ""]))
    assert _kept("near_duplicates", spark, docs, folder) == [1, 2, 5, 6, None]


def test_contaminated_documents_go(spark, documents, folder, sentences):
    item = sentences(901, 30)
    docs = documents([sentences(3, 50), sentences(4, 50) + " " + item, sentences(5, 2000) + " " + item, None])
    assert _kept("contamination", spark, _with_unnumbered(docs), folder) == [1, 3, 4, None]


def test_sources_are_repeated_up_to_twice(spark, documents, folder, sentences):
    docs = documents([sentences(i, 30) for i in range(200)], ["a"] * 20 + ["b"] * 180)
    kept = _kept("mixing", spark, docs, folder)
    assert [kept.count(i) for i in range(1, 21)] == [2] * 20 and abs(len(kept) - 300) <= 2


def test_token_files_follow_the_documents(spark, documents, folder, sentences):
    rows = corpus_pipeline.write_tokens(spark, documents([sentences(1, 9), None, "x"]), folder).orderBy("doc_id").collect()
    assert [r.start for r in rows] == [0, rows[0].n_tokens, rows[0].n_tokens + 1] and rows[1].n_tokens == 1
