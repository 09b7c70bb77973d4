"""Character spans of one text, and bounded samples of texts to learn them from."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Covered:
    """The characters inside any of some spans (start, end), kept as ranges in order, so that a look-up is a short search."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        """Whether any character of the span is covered."""
        before = bisect_left(self.starts, end) - 1
        return before >= 0 and self.ends[before] > start

    def holds(self, start: int, end: int) -> bool:
        """Whether all of the span is covered."""
        before = bisect_right(self.starts, start) - 1
        return before >= 0 and self.ends[before] >= end


def sample_texts(docs: DataFrame, texts: int) -> list[str]:
    """At most ``texts`` different texts of ``docs``, drawn by their hash; the texts of other rows are never moved."""
    hashed = docs.select("text", F.xxhash64("text").alias("_key")).filter("text is not null")
    drawn = hashed.select("_key").distinct().orderBy("_key").limit(texts)
    found = hashed.join(F.broadcast(drawn), "_key").groupBy("_key").agg(F.min("text").alias("text"))
    return [r.text for r in sorted(found.toLocalIterator(), key=lambda r: r["_key"])]
