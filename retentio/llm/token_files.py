"""A corpus as files of token ids: written in document order as packed blocks, and read back by document.

The documents are range-partitioned by id and sorted, so the files in order hold the corpus in order, and each task
encodes and writes one file with bounded memory. The manifest (one row a file) says which files make up the corpus and
where each begins; the files lie on shared storage, see ``retentio.llm.files``.

Defined cases: a document without text, and an empty one, has the end id alone. Documents without an id come first.
Documents that share an id follow each other by their texts. Without documents there are no files and no rows. Other
columns of the input are not read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.llm import files, packing, tables
from retentio.llm.encoding import encoder
from retentio.operators.shared import materialize
from retentio.session import scratch_path

END_ID = 2
DOCS_PER_READ = 2000
IDS_PER_READ = 1 << 20
MANIFEST = "part int, path string, n_docs long, n_tokens long"
TOKEN_ROWS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Write every text's ids to files in ``folder``, each text followed by ``end_id``; returns the manifest.

    ``docs`` has ``doc_id`` and ``text``. The manifest has one row a file, with the tokens before it as ``start``.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = encoder(vocabulary).encode, np.array([end_id], "<u4"), TaskContext.get().partitionId()
        path = stream = writer = None
        try:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    if writer is None:
                        path, stream = files.create(folder, files.attempt_name(part, ".ids"))
                        writer = packing.IdFileWriter(stream)
                    writer.add(doc_id.as_py(), np.concatenate([encode(text.as_py() or ""), end]))
            if writer is not None:
                writer.finish()
        finally:
            if stream is not None:
                stream.close()
        if writer is not None:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "path": [path], "n_docs": [len(writer.docs)],
                "n_tokens": [sum(writer.counts)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = materialize(ordered.mapInArrow(write, MANIFEST))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, docs_per_read: int = DOCS_PER_READ) -> DataFrame:
    """Read the files of a manifest back: per document its place in the corpus, token count and checksum.

    A file is read in runs of ``docs_per_read`` documents, each found through the file's block index.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_for_reading(row["path"]) as stream:
                    ids = packing.IdFile(stream)
                    a, b = row["first"], min(row["first"] + docs_per_read, len(ids.docs))
                    ends = np.cumsum(ids.counts)
                    out = []
                    while a < b:  # documents whose ids are held at once: one, or more while they are few
                        at = int(ends[a] - ids.counts[a])
                        stop = min(b, max(a + 1, int(np.searchsorted(ends, at + IDS_PER_READ, "right"))))
                        held = ids.ids(at, int(ends[stop - 1]))
                        for k in range(a, stop):
                            n, start = int(ids.counts[k]), int(ends[k] - ids.counts[k])
                            out.append((ids.docs[k], row["start"] + start, n, zlib.crc32(held[start - at:start - at + n].tobytes())))
                        a = stop
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*out)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    runs = manifest.select("path", "start", F.explode(F.expr(f"sequence(0L, n_docs - 1, {docs_per_read}L)")).alias("first"))
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # rows are few: their bytes say nothing
    return runs.repartition(tasks, "path", "first").mapInArrow(read, TOKEN_ROWS)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, write the id files, and list from them each document's place, length and checksum."""
    manifest = write_token_files(tables.documents(spark, folder), scratch_path(spark, "token-ids"),
                                 os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(manifest)
