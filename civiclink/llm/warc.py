"""Web archives without repeated payloads.

Headers are shuffled by payload digest, which finds for every repeated payload the first page that
had it. That page is written as a response record; the others become revisit records that point to
it and carry headers only.
"""

from __future__ import annotations

import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.session import work_dir
from civiclink.sources.tables import table_path

# Shorter payloads are always stored: a revisit record would not be smaller.
LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 64 << 20
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(key: Column) -> Column:
    """The record's name, a version 8 UUID around the 64-bit page id; version 8 leaves its bits free."""
    digits = F.lpad(F.lower(F.hex(key)), 16, "0")
    part = lambda start, size: F.substring(digits, start, size)
    return F.coalesce(F.concat(F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-8"), part(13, 3),
                               F.lit("-8000-"), part(16, 1), F.lit("00000000000>")),
                      F.lit("<urn:uuid:00000000-0000-8000-9000-000000000000>"))


def page_of(name: str | None) -> int | None:
    """The page id in a record's name; None for a page that had none."""
    if not name or name[29] == "9":
        return None
    digits = name[10:18] + name[19:23] + name[25:28] + name[34]
    return int.from_bytes(bytes.fromhex(digits), "big", signed=True)


def resolve_revisits(pages: DataFrame, key: str, body: str) -> DataFrame:
    """(key, digest, original): pages whose payload an earlier page has, and the smallest such key."""
    headers = pages.where(F.octet_length(body) >= LEAST_REVISIT_BYTES).select(key, F.sha2(body, 256).alias("digest"))
    first = (headers.groupBy("digest").agg(F.min(key).alias("original"), F.count("*").alias("pages"))
             .where("pages > 1").drop("pages"))
    return headers.join(first, "digest").where(F.col(key) > F.col("original")).distinct()


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", body: str = "html") -> None:
    """Write one WARC record per page into gzipped archives in the new folder ``path``.

    A null body is an empty payload; a null url leaves the target out. Pages without a key are
    stored whole and never referred to. Rows that repeat a key are judged each by its own payload.
    """
    revisits = resolve_revisits(pages, key, body)
    rows = pages.select(F.col(key).alias("key"), F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20").alias("url"),
                        F.coalesce(body, F.lit("")).alias("body"))
    rows = rows.withColumn("digest", F.sha2("body", 256)).join(revisits.withColumnRenamed(key, "key"), ["key", "digest"], "left")
    again = F.col("original").isNotNull()
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("body").cast("string"), F.lit(END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("body")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("key"))), line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("WARC-Refers-To", F.when(again, record_id(F.col("original")))), line("WARC-Profile", F.when(again, PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"))
    mean = pages.agg(F.avg(F.octet_length(body))).first()[0] or 0
    # Two line breaks end a record, so they are the writer's line separator.
    (rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / (mean + 600)))).text(path))


def parse_archive(content: bytes):
    """(headers, block) of every record of a gzipped archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record starts with {line[:40]!r}")
            headers = {}
            while (line := file.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            yield headers, file.read(int(headers["content-length"]))
            if file.read(4) != END.encode():
                raise ValueError("a WARC record is longer than it says")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload) of every record.

    Payloads of responses are checked against their digest. Size and digest of a revisit are those
    of the full payload; its ``payload`` is null, as all are with ``payload=False``.
    """
    def rows(batches):
        for batch in batches:
            for content in batch.column(0):
                out = []
                size = 0
                for headers, block in parse_archive(content.as_py()):
                    http, _, body = block.partition(END.encode())
                    digest = headers["warc-payload-digest"].partition(":")[2]
                    stored = headers["warc-type"] == "response"
                    if stored and hashlib.sha256(body).hexdigest() != digest:
                        raise ValueError(f"the payload of {headers['warc-record-id']} differs from its digest")
                    out.append((page_of(headers["warc-record-id"]), headers.get("warc-target-uri"),
                                int(http.rpartition(b":")[2]), digest, headers["warc-type"],
                                page_of(headers.get("warc-refers-to")), body.decode() if payload and stored else None))
                    size += len(body) if payload else 0
                    if len(out) >= 10_000 or size >= 16 << 20:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)
                        out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(rows, "page_id long, url string, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long, payload string")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages in a new folder and list the records as they read back."""
    path = f"{work_dir(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(table_path(base_dir, "pages")), path)
    return read_archives(spark, path, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
