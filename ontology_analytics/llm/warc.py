"""WARC archives written and read back as a table of payload chunks.

Writing uses Spark's text writer with the blank lines that end a record as the line
separator, so archives land in any store that Spark writes to. Reading streams each
archive and returns a payload as rows of a record and a chunk number. Each chunk
carries the digest and size of the payload up to its end, so nothing ever holds a
whole payload: the last chunk has the figures of all of it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics.llm.storage import saved

CHUNK_BYTES = 1 << 20
RECORDS_PER_FILE = 100_000
BASE_32, HEX_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = (
    "record_id string, record_type string, refers_to string, declared_digest string, chunk int, last boolean, "
    "data binary, bytes_so_far bigint, digest_so_far string"
)


def sha1_base32(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a binary or string column."""
    digits = F.upper(F.sha1(data))
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), HEX_32, BASE_32)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``digest`` and ``refers_to`` to ``page_id, url, html``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest ``page_id`` keeps a null ``refers_to``; the others get its ``page_id``.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), sha1_base32(payload.cast("binary")).alias("digest"))
    latest = saved(pages.groupBy("digest").agg(F.max("page_id").alias("latest")), "latest-payloads")
    repeats = (F.octet_length("html") >= min_bytes) & (F.col("latest") != F.col("page_id"))
    return pages.join(latest, "digest").select(*pages.columns, F.when(repeats, F.col("latest")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record for each row of ``page_id, url, html, digest, refers_to``.

    A row without ``refers_to`` is a response with its HTTP head and payload, any
    other a revisit without payload. Files are compressed with gzip. ``path`` must not
    exist yet.
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("html")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def urn(number: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(number).cast("string"), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn("page_id")),
        F.when(F.col("url").isNotNull(), field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", ""))).otherwise(""),
        field("WARC-Date", F.lit(date)),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(field("WARC-Refers-To", urn("refers_to")), field("WARC-Profile", F.lit(IDENTICAL))))
        .otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    pages.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).option("compression", "gzip").text(path)


def _fields(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Header fields up to the next blank line, names in lower case, and the bytes read."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of ``CHUNK_SCHEMA`` for each record of an open archive; an empty payload has one chunk."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record should start here, not {version[:40]!r}")
        head, _ = _fields(stream)
        left = int(head["content-length"])
        if head.get("content-type", "").startswith("application/http"):
            left -= _fields(stream)[1]
        who = (
            head["warc-record-id"].strip("<>"),
            head["warc-type"],
            head.get("warc-refers-to", "").strip("<>") or None,
            head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        )
        digest, size, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left))
            if len(data) < min(chunk_bytes, left):
                raise EOFError(f"the archive ends inside record {who[0]}")
            left -= len(data)
            size += len(data)
            digest.update(data)
            yield *who, number, not left, data, size, base64.b32encode(digest.digest()).decode()
            if not left:
                break
            number += 1


def arrow_address(uri: str) -> str:
    """The address of a file for Arrow, which knows S3 by one name only and not by those of Hadoop."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payload chunks of all archives under ``path``, as rows of ``CHUNK_SCHEMA``.

    Spark lists the files; tasks stream them through Arrow's file systems, which
    reach mounted folders, HDFS, S3 and Google Cloud Storage.
    """
    types = {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "bigint": pa.int64()}
    schema = pa.schema([(x.split()[0], types[x.split()[1]]) for x in CHUNK_SCHEMA.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(arrow_address(uri))
                rows, size = [], 0
                with io.BufferedReader(store.open_input_stream(name), CHUNK_BYTES) as stream:
                    for row in chunks(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row[6])
                        if size >= 4 * CHUNK_BYTES or len(rows) >= 5_000:
                            yield _batch(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "path").mapInArrow(read, CHUNK_SCHEMA)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def archived_payloads(chunk_table: DataFrame) -> DataFrame:
    """``record_id, record_type, refers_to, payload_bytes, payload_digest``, one row for each record.

    A revisit has the size and digest of the payload that it refers to. If that is in none
    of the archives, the size is null and the digest the one that the revisit declares.
    A record that was written more than once has one row.
    """
    ends = chunk_table.where("last").drop("data", "chunk", "last").dropDuplicates(["record_id"])
    ends = saved(ends, "archived-records")
    own = [F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest")]
    responses = ends.where("record_type = 'response'").select("record_id", "record_type", "refers_to", *own)
    referred = responses.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = (
        ends.where("record_type = 'revisit'")
        .select("record_id", "record_type", "refers_to", "declared_digest")
        .join(referred, "refers_to", "left")
        .withColumn("payload_digest", F.coalesce("payload_digest", "declared_digest"))
    )
    return responses.unionByName(revisits.select(responses.columns))
