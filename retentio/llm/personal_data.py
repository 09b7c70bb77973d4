"""Personal data in text: known patterns, and further spans by a semi-Markov conditional random field.

The field cuts a run of words into segments and names each one: e-mail address, IP address, card number, phone number, or
none of these. Features describe a whole segment (its shape, digits, check sum, length and the word before it), so
a number written in groups is scored as one thing. Segments have at most ``LONGEST`` words, which bounds the dynamic
programme that finds the best cut and names together. The weights maximize the likelihood of spans that the patterns find
in a bounded sample of texts, and of the same spans written in ways that no pattern knows (see ``rewritten``). Only runs of words with a digit or an at sign are cut: elsewhere there is nothing to name.

The patterns' own spans are always kept; the field adds those that touch none of them.

Spans are in characters, end exclusive. Defined cases: missing and empty texts have none. Repeated rows are searched each.
Without examples the field adds nothing. Other columns are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import tables
from retentio.llm.spans import Covered, sample_texts

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
LONGEST = 6  # words in a segment
SAMPLE_TEXTS = 1500
STEPS = 60
PART = 40  # words of a run that are learnt from at a time, and at most scored at a time
MARGIN = 2.5  # by which the best cut with a span must beat the best one without it

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits does: the match before it took the whole of its last run.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A run of words with a digit or an at sign each, from the first such character on; and a segment's outer punctuation.
RUN = re.compile(r"[0-9@]\S*(?:\x20[^\s0-9@]{0,8}[0-9@]\S*)*")
EDGE = "\"'.,;:!?*#%&$|<>=[]{}"

Span = tuple[int, int, int]  # place in KINDS, start, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start."""
    spans: list[Span] = []
    last = 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in MAILBOX:
                start -= 1
            if start < m.start():
                spans.append((0, start, m.end()))
                last = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.groups()):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) < 64 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def features(segment: str, words: int) -> np.ndarray:
    """Shape of a whole segment, the same for every kind."""
    core = segment.strip(EDGE)
    digits = re.sub(r"\D", "", core[:64])
    parts = core.split(".")
    plain = not re.search(r"[^0-9\x20().+-]", core)
    return np.array([
        1.0, "@" in core and "." in core[core.find("@"):], core.count("@") == 1, plain, core[:1] == "+", core[:1] == "(",
        plain and len(digits) < 8, plain and 8 <= len(digits) <= 15, plain and 16 <= len(digits) <= 19,
        16 <= len(digits) <= 19 and luhn(digits), len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts),
        words - 1, any(len(g) != 4 for g in core.split()[:-1]), not core,
        plain and bool(re.search(r"[()+-]", core)), plain and not re.search(r"[0-9]{4}", core)])


def word_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Character spans of the words of each run that may hold something to name."""
    last = 0
    for m in RUN.finditer(text):
        start = m.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        last = m.end()
        yield [(start + w.start(), start + w.end()) for w in re.finditer(r"\S+", text[start:last])]


def segment_features(text: str, words: list[tuple[int, int]], first: int = 0, last: int | None = None) -> np.ndarray:
    """Features of the segments by first word (from ``first`` to before ``last``) and length; all 0 for those past the end."""
    last = len(words) if last is None else min(last, len(words))
    table = np.zeros((last - first, LONGEST, len(features("", 1))))
    for i in range(first, last):
        for k in range(min(LONGEST, len(words) - i)):
            table[i - first, k] = features(text[words[i][0]:words[i + k][1]], k + 1)
    return table


class SpanField:
    """The field's weights, one row for each kind; a word that belongs to nothing scores 0."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def best_cut(self, table: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(first word, words, kind, score) of the named segments in the best cut of a run."""
        return self.cut_scores(*self.best_kinds(table))

    def best_kinds(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest kind of each segment, and its score."""
        scores = table @ self.weights.T
        return scores.argmax(2), scores.max(2)

    def cut_text(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int, float]]:
        """The best cut of a run of any length; only its segments' scores are held, not their features."""
        parts = [self.best_kinds(segment_features(text, words, i, i + PART)) for i in range(0, len(words), PART)]
        return self.cut_scores(*(np.concatenate(p) for p in zip(*parts)))

    def cut_scores(self, kinds: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, int, float]]:
        n = len(scores)
        best, step = np.zeros(n + 1), [(1, NONE, 0.0)] * n
        for i in range(n - 1, -1, -1):
            best[i] = best[i + 1]
            for k in range(min(LONGEST, n - i)):
                kind, score = int(kinds[i, k]), float(scores[i, k])
                if score > MARGIN and score + best[i + k + 1] > best[i]:
                    best[i], step[i] = score + best[i + k + 1], (k + 1, kind, score)
        i, found = 0, []
        while i < n:
            words, kind, score = step[i]
            if kind != NONE:
                found.append((i, words, kind, score))
            i += words
        return found


def train(runs: list[tuple[np.ndarray, list[tuple[int, int, int]]]], steps: int = STEPS) -> SpanField:
    """Maximize the likelihood of the named segments (first word, words, kind) of each run, by gradient steps."""
    weights = np.zeros((len(KINDS), len(features("", 1))))
    weights[:, 0] = -3.0
    squares = np.full_like(weights, 1e-6)
    for _ in range(steps):
        slope = -0.01 * weights
        for table, named in runs:
            n = len(table)
            weight = np.exp(np.clip(table @ weights.T, -30, 30))
            ahead, behind = np.zeros(n + 1), np.zeros(n + 1)  # sums over all cuts of the words before and after a place
            ahead[0] = behind[n] = 1
            total = weight.sum(2)
            for i in range(n):
                reach = min(LONGEST, n - i)
                ahead[i + 1] += ahead[i]
                ahead[i + 1:i + 1 + reach] += ahead[i] * total[i, :reach]
            for i in range(n - 1, -1, -1):
                reach = min(LONGEST, n - i)
                behind[i] = behind[i + 1] + total[i, :reach] @ behind[i + 1:i + 1 + reach]
            for i in range(n):
                reach = min(LONGEST, n - i)
                chance = weight[i, :reach] * (ahead[i] * behind[i + 1:i + 1 + reach] / behind[0])[:, None]
                slope -= chance.T @ table[i, :reach]
            for i, words, kind in named:
                slope[kind] += table[i, words - 1]
        squares += slope ** 2
        weights = weights + slope / np.sqrt(squares)
    return SpanField(weights)


def example(text: str, words: list[tuple[int, int]], spans: list[Span]) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """A run's features, with the pattern's spans as segments of whole words."""
    named, taken = [], -1
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        inside = [i for i, (s, e) in enumerate(words) if s < b and a < e]
        if inside and inside[0] > taken and len(inside) <= LONGEST:
            named.append((inside[0], len(inside), kind))
            taken = inside[-1]
    return segment_features(text, words), named


def rewritten(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with its phone numbers written without a country code and its card numbers with dots, and where the spans are then."""
    parts, moved, last, size = [], [], 0, 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < last:
            continue
        written = text[a:b]
        if kind == KINDS.index("phone"):
            written = re.sub(r"^\+[0-9]*[\x20.-]*(?=[(0-9])", "", written)
        elif kind == KINDS.index("card"):
            written = re.sub(r"[\x20-]", ".", written)
        parts += [text[last:a], written]
        size += a - last
        moved.append((kind, size, size + len(written)))
        size, last = size + len(written), b
    return "".join([*parts, text[last:]]), moved


def number_rows(text: str, spans: list[Span]) -> str:
    """The digits of the spans as rows of small numbers and of years, as tables hold them: these name nothing."""
    digits = "".join(re.findall("[0-9]", "".join(text[a:b] for _, a, b in spans)))[:PART]
    return "\n".join(" ".join(digits[k:k + size] for k in range(0, len(digits) - size + 1, size)) for size in (1, 2, 3, 4))


def examples(text: str, spans: list[Span]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """What to learn from a text's runs, in parts of about ``PART`` words that split no span."""
    covered = Covered((a, b) for _, a, b in spans)
    spans = sorted(spans, key=lambda s: s[1])
    starts = [a for _, a, _ in spans]
    for words in word_runs(text):
        first = 0
        while first < len(words):
            last = min(first + PART, len(words))
            while last < len(words) and covered.holds(words[last - 1][1] - 1, words[last][0] + 1):
                last += 1
            a, b = words[first][0], words[last - 1][1]
            yield example(text, words[first:last], spans[bisect_left(starts, a):bisect_left(starts, b)])
            first = last


def training_runs(texts: list[str]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Examples from texts with what the patterns find in them, from the same spans rewritten, and from rows of numbers."""
    for text in texts:
        spans = pattern_spans(text)
        if any(KINDS[kind] in ("card", "phone") for kind, _, _ in spans):
            yield from examples(*rewritten(text, spans))
            yield from examples(number_rows(text, spans), [])
        yield from examples(text, spans)


def learn_field(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> SpanField:
    """Learn from at most ``texts`` documents that hold digits or at signs, drawn by a hash of their text, and from at most
    four times as many examples."""
    runs = list(islice(training_runs(sample_texts(docs.filter(F.col("text").rlike("@|[0-9]{3}")), texts)), 4 * texts))
    return train(runs) if any(named for _, named in runs) else SpanField(np.zeros((len(KINDS), len(features("", 1)))))


def personal_spans(text: str, field: SpanField) -> list[Span]:
    """The patterns' spans and the field's further ones, by kind and start."""
    found = pattern_spans(text)
    covered = Covered((a, b) for _, a, b in found)
    more = []
    for words in word_runs(text):
        if all(covered.holds(*word) for word in words):
            continue
        for i, n, kind, _ in field.cut_text(text, words):
            a, b = words[i][0], words[i + n - 1][1]
            core = text[a:b].strip(EDGE)
            a += text[a:b].find(core)
            if core and not covered.meets(a, a + len(core)):
                more.append((kind, a, a + len(core)))
    return sorted(found + more)


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """One row per document with ``spans`` (kind, start, end, and whether a pattern found it), by kind and start."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = set(pattern_spans(text))
                found.append([{"kind": KINDS[s[0]], "start": s[1], "end": s[2], "by_pattern": s in base}
                              for s in personal_spans(text, shared.value)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(item))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the patterns' kinds, a digest of their spans, and all spans."""
    docs = tables.documents(spark, folder)
    found = find_personal_data(docs, learn_field(docs))
    line = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"size(filter(spans, s -> s.by_pattern and s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(line.format("filter(spans, s -> s.by_pattern)")), 256).alias("base_sha256"),
                        F.expr(line.format("spans")).alias("spans"))
