"""WARC archives of crawled pages, written and read back by Spark.

Every page is stored as one transaction: a request, a response, and a metadata record
that name the response as concurrent.  Pages with the same payload keep it once: the one
with the largest id is a response, the others are revisits that refer to it.  Reading
brings a transaction's records together again by those identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearage.llm.stored import stored
from arrearage.operators import splittable_join

RECORDS_PER_FILE = 20_000
_MARK = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base32, as WARC digests give it: four letters for every five hex digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, record_id: Column, content_type: str, body: Column, *headers: Column) -> Column:
    lines = [F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit(f"Content-Type: {content_type}"), *headers,
             F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))]
    return F.concat(F.lit(_MARK), F.concat_ws("\r\n", *lines), F.lit(_END), body)


def write_archives(pages: DataFrame, folder: str, fetched: str = "1970-01-01T00:00:00Z", id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> None:
    """Write a request, a response or revisit, and a metadata record for every page.

    A null page is an empty payload.  A null url leaves its header out.  Repeated rows are
    transactions of their own, of which one is the response.  ``fetched`` is the time that
    the records bear.
    """
    payload = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("page_id"),
                        F.regexp_replace(F.col(url_column), r"\s", "%20").alias("url"), payload.alias("payload"),
                        base32_sha1(payload).alias("digest"))
    rows = stored(rows, "numbered-pages", compression="zstd")  # a second scan could number them otherwise
    kept = rows.groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("kept"))
    rows = splittable_join(rows, kept, ["digest"], "inner")

    def name(page: Column, row: Column, part: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), row.cast("string"),
                        F.lit(f":{part}>"))

    own = name(F.col("page_id"), F.col("row"), "response")
    first = F.col("row") == F.col("kept.row")
    target = F.concat(F.lit("WARC-Target-URI: "), F.col("url"))
    date = F.lit(f"WARC-Date: {fetched}")
    together = F.concat(F.lit("WARC-Concurrent-To: "), own)
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    refers = F.when(~first, F.concat(F.lit("WARC-Refers-To: "), name(F.col("kept.page_id"), F.col("kept.row"), "response"),
                                     F.lit(f"\r\nWARC-Profile: {_PROFILE}")))
    get = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    facts = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                        F.concat(F.lit("payload-length: "), F.octet_length("payload").cast("string")))
    records = F.concat_ws(
        _END,
        _record("request", name(F.col("page_id"), F.col("row"), "request"), "application/http; msgtype=request", get,
                target, date, together),
        _record(F.when(first, "response").otherwise("revisit"), own, "text/html; charset=utf-8",
                F.when(first, F.col("payload")).otherwise(""), target, date, digest, refers),
        _record("metadata", name(F.col("page_id"), F.col("row"), "metadata"), "application/warc-fields", facts, target,
                date, together))
    (rows.select(records.alias("value")).write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record.  A payload that holds the record mark itself arrives in pieces,
    which are put together until the record has its length."""
    names = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest"]
    held = b""
    for batch in batches:
        rows = []
        for value in batch["value"]:
            held += value.as_py()
            head, _, body = held.partition(b"\r\n\r\n")
            headers = {k.strip().lower(): v.strip() for k, _, v in (
                line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
            length = int(headers.get("content-length", 0))
            if len(body) < length:
                held += _MARK.encode()
                continue
            held = b""
            if "warc-type" in headers:
                rows.append([*map(headers.get, names), body[:length].decode("utf-8", "replace")])
        columns = list(zip(*rows, strict=True)) or [()] * (len(names) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], [
            "type", "id", "concurrent_to", "refers_to", "url", "digest", "content"])


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per capture: ``id, type, url, digest, refers_to, payload, request, metadata``.

    ``request`` and ``metadata`` are the text of each, or null where the archive has none.
    ``payload`` is null for a revisit.  The archives must be gzip files, which are read as
    streams, a record at a time.  Columns that are not used, such as the payload, stay where
    they are read while a capture's records are brought together.
    """
    lines = spark.read.option("lineSep", _MARK).schema("value string").text(folder)
    records = lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(
        _parse, "type string, id string, concurrent_to string, refers_to string, url string, digest string, content string")
    is_response = F.col("type").isin("response", "revisit")

    def of(column: str, condition: Column) -> Column:
        return F.max(F.when(condition, F.col(column)))

    return records.groupBy(F.coalesce("concurrent_to", "id").alias("id")).agg(
        of("type", is_response).alias("type"), of("url", is_response).alias("url"), of("digest", is_response).alias("digest"),
        of("refers_to", is_response).alias("refers_to"), of("content", F.col("type") == "response").alias("payload"),
        of("content", F.col("type") == "request").alias("request"),
        of("content", F.col("type") == "metadata").alias("metadata"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of :func:`read_captures` with their records nested: ``response (id, type, url,
    digest, refers_to, payload)``, ``request`` and ``metadata``."""
    return read_captures(spark, folder).select(
        F.struct("id", "type", "url", "digest", "refers_to", "payload").alias("response"), "request", "metadata")
