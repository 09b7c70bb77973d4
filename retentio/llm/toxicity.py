"""Toxicity scores from averaged subword embeddings and a linear softmax, trained jointly.

A text is the set of its words and their character n-grams (with boundary marks), hashed into a fixed number of vectors.
The vectors' mean goes through a softmax layer; vectors and layer are trained together in numpy on a bounded sample of
labelled texts. A misspelt word still shares n-grams with the word that was learnt. Repeats count once, so a text of one
line said a hundred times is judged by that line.

Since the layer is linear, a trained model is one number for each vector and a bias: the score of a text is the sigmoid of
the numbers' mean plus the bias, and only this table (fixed size) goes to the tasks.

Defined cases: texts without letters, and missing texts, score as the bias alone says. A label that is missing, or whose
text is, is not learnt from. Without labels of both kinds every text scores 0. Repeated rows are scored each. Other columns
of the input are not read for a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import tables

SIZES = (4, 5)  # of the n-grams
BITS = 17  # of an n-gram's hash: 131,072 vectors
DIMENSIONS = 4
PADDING = 200  # zero vectors in every average, so that a few words do not decide alone
EXAMPLES = 1500  # at most, of each label
STEPS = 60
VECTOR_STEP, LAYER_STEP = 150.0, 0.1
MIN_SHARE = 0.005
RARE = 1e-4
SEED = 7
FOLDS = 5


def _letter_table() -> np.ndarray:
    """For each character: itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


_letters: list[np.ndarray] = []
POWERS = np.cumprod(np.full(64, 0x01000193, np.uint32), dtype=np.uint32)


def _bucket(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint32(15)) * np.uint32(0x85EBCA6B)
    return (codes ^ codes >> np.uint32(13)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BITS)


def subwords(text: str) -> np.ndarray:
    """Vector numbers of a text's words and their n-grams, repeats included."""
    if not _letters:
        _letters.append(_letter_table())
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    chars = _letters[0][chars]
    marks = np.flatnonzero(chars == 0)
    starts = marks[:-1][np.diff(marks) > 1] + 1
    places = np.arange(len(chars)) - np.repeat(np.append(-1, marks), np.diff(np.concatenate(([0], marks, [len(chars)]))))
    words = np.add.reduceat(chars * POWERS[places & 63], starts, dtype=np.uint32) if len(starts) else chars[:0]
    found = [_bucket(words)]
    code, inside = chars, None
    for k in range(1, max(SIZES)):  # code: a hash of each k + 1 characters; inside: those between the ends are letters
        if len(chars) <= k:
            break
        code = (code[:-1] * np.uint32(0x9E3779B1)) ^ chars[k:]
        if k > 1:
            letters = chars[k - 1:-1] != 0
            inside = letters if inside is None else inside[:-1] & letters
        if k + 1 in SIZES:
            found.append(_bucket(code[inside] + np.uint32(k)))
    return np.concatenate(found)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # of each n-gram vector
    bias: float

    def score(self, text: str | None) -> float:
        found = np.zeros(1 << BITS, bool)
        found[subwords(text or "")] = True
        grams = np.flatnonzero(found)
        total = self.bias + float(self.weights[grams].sum()) / (PADDING + len(grams))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def train(texts: list[str], toxic: list[int], steps: int = STEPS, seed: int = SEED) -> ToxicityModel:
    """Fit vectors and softmax layer together by gradient steps of falling length over all texts.

    Both labels weigh the same. Subwords found in fewer than ``MIN_SHARE`` of the texts are not learnt, and frequent ones
    count for less, as their share of all text grows.
    """
    truth = np.array(toxic, np.int64)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -500.0)
    bags = [np.unique(subwords(t)) for t in texts]
    rows = np.repeat(np.arange(len(bags)), [len(g) for g in bags])
    grams = np.concatenate(bags)
    shares = np.repeat([1 / (PADDING + len(g)) for g in bags], [len(g) for g in bags])
    common = np.bincount(grams, shares, 1 << BITS) / len(bags)
    scale = np.where(np.bincount(grams, minlength=1 << BITS) >= max(2, MIN_SHARE * len(bags)), RARE / (RARE + common), 0)
    learnt = scale[grams] > 0
    used, grams = np.unique(grams[learnt], return_inverse=True)
    rows, shares = rows[learnt], (shares[learnt] * scale[used][grams]).astype(np.float32)

    rng = np.random.default_rng(seed)
    vectors, layer, bias = rng.normal(0, 0.01, (len(used), DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    weight = np.where(truth == 1, 0.5 / (truth == 1).sum(), 0.5 / (truth == 0).sum())
    for step in range(steps):
        mean = np.stack([np.bincount(rows, v[grams] * shares, len(bags)) for v in vectors.T], 1)
        logits = mean @ layer + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        chance[np.arange(len(bags)), truth] -= 1
        error = chance * weight[:, None]
        slopes = np.stack([np.bincount(grams, b[rows] * shares, len(used)) for b in (error @ layer.T).T], 1)
        left = 1 - step / steps
        vectors -= VECTOR_STEP * left * slopes / (np.linalg.norm(slopes) + 1e-12)
        layer -= LAYER_STEP * (mean.T @ error) / (np.linalg.norm(mean.T @ error) + 1e-12)
        bias -= LAYER_STEP * error.sum(0) / (np.abs(error.sum(0)).max() + 0.05)
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = scale[used] * (vectors @ (layer[:, 1] - layer[:, 0]))
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in ``FOLDS``, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def train_on(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Fit on at most ``examples`` texts of each label, drawn by a hash of their ids, outside the held-out fold."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    drawn = [known.filter(F.col("toxic") == x).orderBy(F.xxhash64("doc_id", F.lit(SEED))).limit(examples) for x in (0, 1)]
    sample = docs.select("doc_id", "text").filter("text is not null").join(
        F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("doc_id", "text", "toxic").toPandas()
    sample = sample.sort_values(["doc_id", "toxic", "text"])
    return train(list(sample["text"]), [int(x) for x in sample["toxic"]])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the chance from 0 to 1 that a reader would label the text toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([shared.value.score(t) for t in part], dtype="float64")

    return docs.withColumn("toxicity", score(F.col("text")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, by a model that never saw the held-out labels."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    scored = with_toxicity(docs, train_on(docs, tables.labels(spark, folder)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
