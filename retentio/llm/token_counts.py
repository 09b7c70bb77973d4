"""Token counts of the parts of a text, from one encoding of the whole.

Encoding a part by itself gives other tokens than the whole text has there, so counts of parts do not add up. Here each
text is encoded once, the tokens' character spans are joined to the sections that they fall in, and each token counts
for exactly one section: the one that holds its first character. A token that crosses a boundary thus belongs to the
section where it begins, and the sections' counts add up to the document's.

Sections are lines by default, the line feeds that end a line belonging to it; ``boundary`` is the pattern that ends one.

Defined cases: a document without text or with an empty one has one section without tokens. Repeated rows are counted
each by itself. Other columns of the input are not read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from retentio.llm import tables
from retentio.llm.encoding import encoder

LINES = r"\n+"
SECTION_ROWS = "doc_id long, section int, start long, end long, n_tokens long"


def section_starts(text: str, boundary: str = LINES) -> np.ndarray:
    """Character offsets at which the sections of a text begin; the first is 0."""
    ends = [m.end() for m in re.finditer(boundary, text) if 0 < m.end() < len(text)]
    return np.array([0, *ends], np.int64)


def attribute(token_starts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens per section: a token belongs to the section whose span holds the token's start. Both are sorted."""
    return np.diff(np.append(np.searchsorted(token_starts, starts), len(token_starts)))


def section_token_counts(docs: DataFrame, vocabulary: str, boundary: str = LINES) -> DataFrame:
    """Per document and section: its character span (end exclusive) and the tokens that begin in it.

    ``docs`` has ``doc_id`` and ``text``; sections are numbered from 1.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary)
        lengths = tokens.byte_lengths()
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                columns: list[list[np.ndarray]] = [[], [], [], []]
                for text in part.column(1):
                    text = text.as_py() or ""
                    starts = section_starts(text, boundary)
                    ends = np.append(starts[1:], len(text))
                    # Token lengths are bytes: the boundaries are compared as bytes too.
                    byte_starts = starts if text.isascii() else np.cumsum(
                        [0] + [len(text[a:b].encode()) for a, b in zip(starts[:-1], ends[:-1])])
                    size = lengths[tokens.encode(text)]
                    counts = attribute(np.cumsum(size) - size, byte_starts)
                    for column, values in zip(columns, (np.arange(1, len(starts) + 1), starts, ends, counts)):
                        column.append(values)
                sections = [len(c) for c in columns[0]]
                doc_ids = part.column(0).take(pa.array(np.repeat(np.arange(len(sections)), sections)))
                section, start, end, n = (np.concatenate(c) for c in columns)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(section, pa.int32()), pa.array(start), pa.array(end), pa.array(n)],
                    ["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, SECTION_ROWS)


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, counted from one encoding of the whole document."""
    return section_token_counts(tables.documents(spark, folder),
                                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
