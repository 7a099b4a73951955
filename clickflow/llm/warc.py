"""WARC archives that store equal payloads once.

Record headers are shuffled by payload digest; the first record of a payload stays a
response and the others become revisits that name it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import materialize, read_columns, with_place
from clickflow.session import work_path

BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = "record_id string, record_type string, refers_to_id string, uri string, payload_digest string, payload_bytes long"


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Decide for every row of ``pages(page_id, url, html)`` whether its payload is stored or referred to.

    Adds ``record_id``, ``payload_digest``, ``record_type`` and ``refers_to_id``.  Of equal
    payloads of at least ``min_bytes`` the smallest page id is the response (null ids come
    last; among repeated rows one is taken).  Rows are told apart by their place in the
    table.  Null html is an empty payload.
    """
    records = with_place(pages.select("page_id", "url", "html")).select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), "place")
    shared = F.octet_length("html") >= min_bytes
    records = records.withColumn("payload_digest", F.sha2("html", 256)).withColumn(
        "record_id", F.format_string("urn:page:%s:%d", F.coalesce(F.col("page_id").cast("string"), F.lit("")), "place"))
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "place", "record_id")).alias("first")
    # Written first, so that the join has plain inputs and can split a payload with very many copies.
    originals = materialize(records.where(shared).groupBy(F.col("payload_digest").alias("key")).agg(first), "originals")
    # Payloads too small to share get keys of their own, which match nothing and spread evenly.
    key = F.when(shared, F.col("payload_digest")).otherwise(F.col("record_id"))
    original = F.coalesce(F.col("first.record_id"), F.col("record_id"))
    return records.withColumn("key", key).join(originals, "key", "left").select(
        "page_id", "url", "html", "payload_digest", "record_id",
        F.when(original == F.col("record_id"), "response").otherwise("revisit").alias("record_type"),
        F.when(original != F.col("record_id"), original).alias("refers_to_id"))


def record_text(fetched_at: str) -> Column:
    """A whole WARC record, without its closing blank lines."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(BREAK * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    fields = [
        ("WARC-Type", F.col("record_type")), ("WARC-Record-ID", F.format_string("<%s>", "record_id")),
        ("WARC-Date", F.lit(fetched_at)), ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("WARC-Refers-To", F.when(revisit, F.format_string("<%s>", "refers_to_id"))),
        ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]  # null if the record lacks the field
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(BREAK * 2), block)


def write_archives(records: DataFrame, path: str, fetched_at: str, records_per_file: int = 10_000) -> None:
    """Write the rows of :func:`mark_revisits` as gzip-compressed WARC files with fresh headers."""
    (records.select(record_text(fetched_at)).write.option("lineSep", BREAK * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of each record of an open archive."""
    while line := stream.readline():
        if line.strip():
            fields = {}
            while (line := stream.readline().decode("utf-8").strip()):
                name, _, value = line.partition(":")
                fields[name.lower()] = value.strip()
            yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record; digest and size are those of the payload found in it (null for revisits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    payload = block.partition(b"\r\n\r\n")[2] if fields["warc-type"] == "response" else None
                    rows.append((fields["warc-record-id"][1:-1], fields["warc-type"],
                                 fields.get("warc-refers-to", "")[1:-1] or None, fields.get("warc-target-uri"),
                                 payload if payload is None else hashlib.sha256(payload).hexdigest(),
                                 payload if payload is None else len(payload)))
                kinds = [pa.string()] * 5 + [pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*zip(*rows)] or [[]] * 6, kinds)],
                                                 names=re.findall(r"(\w+) (?:string|long)", HEADERS))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, HEADERS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the payload digest and size of the response they refer to."""
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("stored_id"), F.col("payload_digest").alias("digest"), F.col("payload_bytes").alias("size"))
    stored = F.coalesce("refers_to_id", "record_id")
    return records.drop("payload_digest", "payload_bytes").join(originals, stored == F.col("stored_id")).select(
        "record_id", "record_type", "refers_to_id", "uri", F.col("digest").alias("payload_digest"),
        F.col("size").alias("payload_bytes"))


def archive_pages(pages: DataFrame, path: str, fetched_at: str) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` in ``path`` and return what the archives hold, by page."""
    write_archives(mark_revisits(pages), path, fetched_at)
    page = lambda name: F.split(name, ":")[2].try_cast("long")
    return resolve_revisits(read_archives(pages.sparkSession, path)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to_id").alias("refers_to"), "uri")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated web archives of all crawled pages, read back."""
    now = spark.sql("select date_format(to_utc_timestamp(now(), current_timezone()), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    return archive_pages(read_columns(spark, data_dir, "pages", "page_id", "url", "html"),
                         work_path(spark, "llm", "archives", fresh=True), now)
