"""Deduplicated web archives: equal payloads are stored once, and later captures refer to the stored one.

Captures become headers (id, payload digest and length) first, and only headers are shuffled by digest. Of records with
equal payloads of at least ``min_bytes`` bytes, the one with the largest id is the response; the others become revisit
records that name it. The archives are then written from the payloads and this plan, each record with a fresh header and
compressed by itself, and can be read record by record. ``resolve`` joins the revisits of archives to the responses they
refer to, for their payload's length.

A payload shared by a third of all captures is one header row after partial aggregation, and its rows are joined from
materialized tables, which adaptive execution can split.

Defined cases: a missing payload is an empty one; a missing address is an empty header field. Line breaks in an address
are percent-encoded. Captures without an id are left out, since nothing could refer to them; ids are unique.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import files, tables
from retentio.operators.shared import materialize
from retentio.session import scratch_path

DATE = "1970-01-01T00:00:00Z"  # of captures whose date is not known
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER_END = b"\r\n\r\n"
RECORDS = "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long"


def record_uri(page_id: int) -> str:
    return f"<urn:capture:{page_id}>"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One record as it stands in an archive, compressed by itself. A revisit keeps the payload's digest, not its bytes."""
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_uri(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        **({"WARC-Profile": PROFILE, "WARC-Refers-To": record_uri(refers_to)} if revisit else {}),
        "Content-Type": "application/http;msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}"
    return gzip.compress(head.encode() + HEADER_END + block + HEADER_END, 6, mtime=0)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a compressed archive."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("not a WARC record")
            fields = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name.strip().lower()] = value.strip()
            yield fields, archive.read(int(fields["content-length"]))


def revisit_plan(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, refers_to) of the captures whose payload another one stores."""
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    headers = materialize(captures.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
                                  .filter(F.col("page_id").isNotNull() & (F.col("size") >= min_bytes)))
    stored = materialize(headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                                .filter("n > 1").drop("n"))
    return headers.join(stored, "digest").filter("page_id < refers_to").select("page_id", "refers_to")


def write_archives(captures: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``captures`` (``page_id``, ``url``, binary ``payload``) to deduplicated archives; returns their paths."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = stream = None
        try:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*batch.columns):
                    if stream is None:
                        path, stream = files.create(folder, files.attempt_name(TaskContext.get().partitionId(), ".warc.gz"))
                    stream.write(warc_record(page_id.as_py(), url.as_py(), payload.as_py() or b"", refers_to.as_py()))
        finally:
            if stream is not None:
                stream.close()
        if path is not None:
            yield pa.RecordBatch.from_pydict({"path": [path]})

    plan = materialize(revisit_plan(captures, min_bytes))
    planned = captures.filter("page_id is not null").select("page_id", "url", "payload").join(plan, "page_id", "left")
    return materialize(planned.mapInArrow(write, "path string"))


def read_headers(archives: DataFrame) -> DataFrame:
    """One row per record of the archives at ``path``; the payload's length only where it is stored."""
    capture = re.compile(r"<urn:capture:(-?\d+)>")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with files.open_for_reading(path) as stream:
                    for fields, block in read_records(stream):
                        refers = capture.match(fields.get("warc-refers-to", ""))
                        size = None if refers else len(block) - block.index(HEADER_END) - len(HEADER_END)
                        rows.append({
                            "page_id": int(capture.match(fields["warc-record-id"])[1]), "record_type": fields["warc-type"],
                            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"), "payload_bytes": size,
                            "refers_to": int(refers[1]) if refers else None})
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # rows are few: their bytes say nothing
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, RECORDS)


def resolve(headers: DataFrame) -> DataFrame:
    """``headers`` with each revisit joined to the response it refers to: it has that payload's length."""
    headers = materialize(headers)
    sizes = materialize(headers.filter("refers_to is not null").select("refers_to").distinct()
                               .join(headers.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("size")),
                                     "refers_to"))
    revisits = headers.filter("refers_to is not null").drop("payload_bytes").join(sizes, "refers_to", "left")
    return headers.filter("refers_to is null").unionByName(revisits.withColumnRenamed("size", "payload_bytes"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, storing equal pages once, and list what the archives hold."""
    captures = tables.pages(spark, folder).select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    return resolve(read_headers(write_archives(captures, scratch_path(spark, "archives")))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
