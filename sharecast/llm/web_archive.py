"""WARC web archives: write crawled pages, read archives, assemble captures.

A capture leaves several records: the request, the response (or a revisit record where
the payload was stored before) and metadata, tied together by ``WARC-Concurrent-To``.
``read_archives`` parses the records of archive files and ``assemble_captures`` joins them
into one nested row per capture.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.sources.tables import bounded_broadcast, checkpoint, read_table, scratch_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"
RECORDS_PER_FILE = 6000
ROWS_PER_BATCH = 500

RECORD_SCHEMA = ("record_id string, type string, target_uri string, date string, "
                 "concurrent_to string, refers_to string, http_header string, payload binary")


def record_text(kind: str, record_id: Column, uri: Column, content_type: str, block: Column,
                *more: Column) -> Column:
    """One record without its last line feed, which the text writer adds."""
    def header(name: str, value) -> Column:
        return F.concat(F.lit(name + ": "), value, F.lit(END))

    return F.concat(F.lit(f"WARC/1.1{END}WARC-Type: {kind}{END}"),
                    header("WARC-Record-ID", record_id),
                    header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                                      "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                    header("WARC-Target-URI", uri), *more,
                    header("Content-Type", F.lit(content_type)),
                    header("Content-Length", F.octet_length(block).cast("string")),
                    F.lit(END), block, F.lit(END + "\r"))


def record_id(kind: str, page: Column) -> Column:
    return F.concat(F.lit(f"<urn:{kind}:"), page.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 1000,
                   id_col: str = "page_id", url: str = "url", html: str = "html",
                   max_broadcast: int = 1_000_000) -> None:
    """Write a request, a response or revisit, and a metadata record per page to ``path``.

    Among equal payloads of at least ``min_revisit_bytes`` bytes the page with the largest
    id holds the payload and the others refer to it. Null html is an empty payload, a null
    url an empty address; line ends inside a url are dropped, as a header cannot hold them.
    Copies are found from (digest, id) pairs, and one payload shared by very many pages is
    reduced to its largest id before the shuffle. Payloads themselves are shuffled only if
    there are more than ``max_broadcast`` revisits to look up. Files are plain WARC 1.1, written through Spark's text writer, so they reach any storage that
    Spark does and a lost task is simply written again."""
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page"), body.alias("body"), F.sha1(body).alias("digest"),
                        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), "[\r\n]", "").alias("uri"))
    large = F.octet_length("body") >= min_revisit_bytes
    holders = (rows.where(large).groupBy("digest")
               .agg(F.max("page").alias("holder"), F.count(F.lit(1)).alias("copies"))
               .where("copies > 1").drop("copies"))
    ids = rows.where(large).select("page", "digest").join(holders, "digest")
    revisits = (ids.where("page < holder").groupBy("page", "digest")
                .agg(F.max("holder").alias("holder")))
    rows = rows.join(bounded_broadcast(checkpoint(revisits), max_broadcast), ["page", "digest"], "left")

    page, uri = F.col("page"), F.col("uri")
    http = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}{END}")
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit(END))
    refers = F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}{END}WARC-Refers-To: "),
                      record_id("response", F.col("holder")), F.lit(END))
    reply = record_id("response", page)
    together = F.concat(F.lit("WARC-Concurrent-To: "), reply, F.lit(END))
    response = F.when(
        F.col("holder").isNull(),
        record_text("response", reply, uri, "application/http;msgtype=response",
                    F.concat(http, F.col("body")), digest)).otherwise(
        record_text("revisit", reply, uri, "application/http;msgtype=response", http, digest, refers))
    get = F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{END}{END}"))
    request = record_text("request", record_id("request", page), uri,
                          "application/http;msgtype=request", get, together)
    metadata = record_text("metadata", record_id("metadata", page), uri, "application/warc-fields",
                           F.concat(F.lit("page: "), page.cast("string"), F.lit(END)), together)
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one archive file, plain or gzipped, as tuples in RECORD_SCHEMA's order."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        start = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:start].decode("utf-8", "replace").split(END)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        begin, at = start + 4, start + 8 + int(fields["content-length"])
        http, payload = None, data[begin:at - 4]
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = payload.partition(b"\r\n\r\n")
            http = head.decode("utf-8", "replace")
        yield (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"),
               fields.get("warc-date"), fields.get("warc-concurrent-to"),
               fields.get("warc-refers-to"), http, payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files under ``path``, columns as in RECORD_SCHEMA.

    A file is read as a whole by one task, so archives should be cut into files that fit a
    task's memory, as ``write_archives`` does. A damaged file fails the job."""
    columns = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for record in parse_records(data):
                    rows.append(record)
                    if len(rows) == ROWS_PER_BATCH:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record, with its request and metadata nested.

    Columns: record_id, type, target_uri, date, refers_to, payload_bytes, payload_digest
    (SHA-1, both of the full payload: a revisit takes them from the record it refers to),
    payload (null for revisits), request (target_uri, http_header) and metadata (payload),
    null where the archive lacks them. Of several requests for one response, the one with
    the smallest record id counts."""
    replies = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id", "type", "target_uri", "date", "refers_to",
        F.octet_length("payload").cast("long").alias("n"), F.sha1("payload").alias("sha1"),
        F.when(F.col("type") == "response", F.col("payload")).alias("payload"))
    stored = replies.where("type = 'response'").groupBy(F.col("record_id").alias("holder")).agg(
        F.max_by("n", "sha1").alias("holder_n"), F.max("sha1").alias("holder_sha1"))

    def beside(kind: str, *fields: str) -> DataFrame:
        return (records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.min_by(F.struct(*fields), "record_id").alias(kind)))

    own = F.col("type") == "response"
    return (replies.join(beside("request", "target_uri", "http_header"), "record_id", "left")
            .join(beside("metadata", "payload"), "record_id", "left")
            # a response refers to itself, so that no null key gathers all of them in one task
            .join(stored, F.coalesce("refers_to", "record_id") == F.col("holder"), "left")
            .select("record_id", "type", "target_uri", "date", "refers_to",
                    F.when(own, F.col("n")).otherwise(F.col("holder_n")).alias("payload_bytes"),
                    F.when(own, F.col("sha1")).otherwise(F.col("holder_sha1")).alias("payload_digest"),
                    "payload", "request", "metadata"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back and list the captures."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    page = r":(-?\d+)>"
    return assemble_captures(read_archives(spark, path)).select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", page, 1).cast("long").alias("refers_to"),
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"page: (-?\d+)", 1)
        .cast("long").alias("metadata_page_id"), F.col("request.target_uri").alias("requested_uri"))
