"""Secrets in text: known patterns, and strings that look random to character models.

Two Markov models give the chance of each character after the one before it: one learnt from random strings such as keys,
one from ordinary identifiers and words. A long run of key characters is reported when the first explains it so much better
that the log-likelihood ratio per character passes a limit. The patterns (assignments to a secret's name, access key ids,
long hexadecimal runs) report what they match whatever the models say.

Spans are in characters, end exclusive. Defined cases: missing and empty texts have no spans. Repeated rows are scanned
each. Without labelled strings of a kind its model holds all characters equally likely. Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import tables
from retentio.llm.spans import Covered, sample_texts

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SAMPLE_TEXTS = 3000  # from which the models' labelled strings come
LIMIT = 1.0  # log-likelihood ratio per character
SMOOTHING = 0.5
BACKING = 10.0  # characters' worth of the single frequencies behind each transition

Span = tuple[int, int, int]  # start, place in KINDS, end


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, in order of start."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _codes(string: str) -> np.ndarray:
    """Places in the alphabet, led by the mark for a string's start."""
    return np.array([len(ALPHABET), *(i for i in map(ALPHABET.find, string) if i >= 0)])


class RandomStringModel:
    """Log-likelihood ratio of random strings over ordinary ones, from labelled samples of both."""

    def __init__(self, random: Iterable[str], ordinary: Iterable[str]):
        tables = []
        for strings in (random, ordinary):
            counts = np.zeros((len(ALPHABET) + 1, len(ALPHABET)))
            for s in strings:
                codes = _codes(s)
                np.add.at(counts, (codes[:-1], codes[1:]), 1)
            # After a character seen rarely or never, the next ones are as frequent as anywhere.
            single = counts.sum(0) + SMOOTHING
            counts += BACKING * single / single.sum()
            tables.append(np.log(counts / counts.sum(1, keepdims=True)))
        self.ratio = tables[0] - tables[1]

    def per_character(self, string: str) -> float:
        codes = _codes(string)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def secret_spans(text: str, model: RandomStringModel, limit: float = LIMIT) -> list[Span]:
    """The patterns' spans, and the random strings that touch none of them."""
    found = pattern_spans(text)
    covered = Covered((a, b) for a, _, b in found)
    more = []
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        if not covered.meets(a, b) and model.per_character(m[0]) > limit:
            more.append((a, 3, b))
    return sorted(found + more)


def learn_model(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> RandomStringModel:
    """Learn from the strings of at most ``texts`` documents with a pattern match and as many others.

    What a pattern matched is labelled random; other words of eight letters or more are labelled ordinary.
    """
    marked = F.col("text").rlike(r"AKIA[A-Z0-9]{14}|[0-9a-f]{24}|(password|passwd|secret|token|api_?key)[\"' ]*[:=]")
    random, ordinary = [], []
    for text in [*sample_texts(docs.filter(marked), texts), *sample_texts(docs.filter(~marked), texts)]:
        spans = pattern_spans(text)
        covered = Covered((a, b) for a, _, b in spans)
        random += [re.split(r"[\s:='\"]+", text[a:b])[-1] if k == 0 else text[a:b] for a, k, b in spans]
        ordinary += [m[0] for m in re.finditer(r"[A-Za-z_-]{8,}", text) if not covered.meets(*m.span())]
    return RandomStringModel(random, ordinary)


def find_secrets(docs: DataFrame, model: RandomStringModel, limit: float = LIMIT) -> DataFrame:
    """One row per document with ``spans``: start, end, kind and whether a pattern or the model found it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = "doc_id long, spans array<struct<start: int, end: int, kind: string>>"

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in batches:
            found = [[{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in secret_spans(t.as_py() or "", shared.value, limit)]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, rows)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the patterns' kinds, a digest of their spans, and all spans."""
    docs = tables.documents(spark, folder)
    found = find_secrets(docs, learn_model(docs))
    line = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    base = F.array_join(F.expr(line.format(f"filter(spans, s -> s.kind != '{KINDS[3]}')")), ",")
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        F.array_join(F.expr(line.format("spans")), ",").alias("spans"))
