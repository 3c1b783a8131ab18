"""Web archives: write captures as WARC records, read them back, and assemble transactions.

A capture takes three records: the request, the response, and metadata. Request and
metadata name the response in WARC-Concurrent-To. A page whose payload equals that of
another page is archived as a revisit: it names the response that holds the payload and
carries only the HTTP headers.

Archives are plain gzip files of records, written and read by Spark, so they may lie in
any store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.functions.storage import stored

LINE = "\r\n"
# Records in one archive file, at most; a file is parsed as a whole.
FILE_RECORDS = 6_000
RECORD = ("record_id string, kind string, concurrent_to string, refers_to string, uri string, digest string, "
          "http string, payload_bytes bigint, payload binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a column in upper-case base 32: four groups of 40 bits, each eight digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column, name: Column, uri: Column, date: str, block: Column, content: str, more: Column) -> Column:
    head = F.concat(F.lit(f"WARC/1.1{LINE}WARC-Type: "), kind, F.lit(f"{LINE}WARC-Record-ID: <"), name,
                    F.lit(f">{LINE}WARC-Date: {date}{LINE}WARC-Target-URI: "), uri, F.lit(LINE), more,
                    F.lit(f"Content-Type: {content}{LINE}Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(head, F.lit(LINE * 2), block)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive pages (page_id, url, html) under a new path.

    The payload is the html in UTF-8; a null is empty. Of the pages with equal payloads
    the one with the least id becomes the response, the others revisit it. Every row is
    a capture of its own, named by its id and a number, also where rows share an
    id or repeat as a whole. A null id comes before all others. White space in a url is
    written as %20.
    """
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s+", "%20").alias("uri"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumns({
                             "digest": base32_sha1(F.col("html")), "row": F.monotonically_increasing_id()})
    # Numbers hold only for rows that are written once; then a payload that many pages share can also be split.
    pages = stored(pages, "pages")
    order = F.coalesce(F.col("page_id").cast("bigint"), F.lit(-2 ** 63))
    first = pages.groupBy("digest").agg(F.min(order).alias("first"), F.min_by("row", order).alias("first_row"))
    pages = pages.join(stored(first, "responses").hint("merge"), "digest")
    again = F.col("row") != F.col("first_row")
    name = F.concat(F.lit("urn:page:"), order.cast("string"), F.lit(":"), "row")
    source = F.concat(F.lit("urn:page:"), F.col("first").cast("string"), F.lit(":"), "first_row")
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), size,
                    F.lit(LINE * 2))
    linked = F.concat(F.lit("WARC-Concurrent-To: <"), name, F.lit(f">{LINE}"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest", F.lit(LINE))
    revisit = F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" + LINE),
                       F.lit("WARC-Refers-To: <"), source, F.lit(f">{LINE}"))
    records = [
        _record(F.lit("request"), F.concat(name, F.lit(":request")), F.col("uri"), date,
                F.concat(F.lit("GET "), "uri", F.lit(f" HTTP/1.1{LINE * 2}")), "application/http; msgtype=request", linked),
        _record(F.when(again, "revisit").otherwise("response"), name, F.col("uri"), date,
                F.concat(http, F.when(again, "").otherwise(F.col("html"))), "application/http; msgtype=response",
                F.concat(digest, F.when(again, revisit).otherwise(""))),
        _record(F.lit("metadata"), F.concat(name, F.lit(":metadata")), F.col("uri"), date,
                F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(LINE)),
                "application/warc-fields", linked)]
    (pages.select(F.explode(F.array(*records)).alias("value")).write.option("lineSep", LINE * 2)
     .option("maxRecordsPerFile", FILE_RECORDS).text(path, compression="gzip"))


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.decode("utf-8", "replace").lower(): value.decode("utf-8", "replace").strip() for name, _, value in pairs}


def parse_records(data: bytes, with_payload: bool = True) -> Iterator[dict]:
    """The records of one archive, found by their stated lengths."""
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = _fields(data[at:end])
        stop = end + 4 + int(fields["content-length"])
        kind, payload, http, digest, size = fields["warc-type"], data[end + 4:stop], None, None, None
        if kind in ("request", "response", "revisit"):
            head, _, payload = payload.partition(b"\r\n\r\n")
            http = head.decode("utf-8", "replace")
        if kind == "response":
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        elif kind == "revisit":
            size = int(_fields(head).get("content-length", 0))
            digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        yield {"record_id": fields["warc-record-id"].strip("<>"), "kind": kind,
               "concurrent_to": fields.get("warc-concurrent-to", "").strip("<>") or None,
               "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "uri": fields.get("warc-target-uri"),
               "digest": digest, "http": http, "payload_bytes": size,
               "payload": payload if with_payload or kind == "metadata" else None}
        at = data.find(b"WARC/", stop)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of the gzip archives in a folder.

    The digest and size of a response are those of the payload as read; a revisit has
    those that it states. ``with_payload=False`` leaves out the payloads of pages.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = [pa.int64() if "bytes" in name else pa.binary() if name == "payload" else pa.string() for name in names]
    schema = pa.schema(list(zip(names, kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rest, data = content.as_py(), b""
                while rest:
                    member = zlib.decompressobj(31)
                    data += member.decompress(rest)
                    rest = member.unused_data
                rows = []
                for record in parse_records(data, with_payload):
                    rows.append(record)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def transactions(records: DataFrame) -> DataFrame:
    """One nested row for each capture: record_id, response, request and metadata.

    Requests and metadata are joined to the response or revisit that they are concurrent
    to. Those whose response is missing form a row without one. Records that repeat a
    name and kind count once.
    """
    parts = F.struct(*(name for name in records.columns if name not in ("record_id", "concurrent_to")))

    def of(*kinds: str) -> Column:
        return F.first(F.when(F.col("kind").isin(*kinds), parts), ignorenulls=True)

    key = F.when(F.col("kind").isin("request", "metadata"), F.col("concurrent_to"))
    return (records.groupBy(F.coalesce(key, "record_id").alias("record_id"))
            .agg(of("response", "revisit").alias("response"), of("request").alias("request"),
                 of("metadata").alias("metadata")))
