"""Web archives (WARC): write page captures as archives, read archives, and join their records into captures.

A capture is a request, a response (or a revisit of an equal earlier payload)
and a metadata record.  Request and metadata name the response's record in
``WARC-Concurrent-To``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import join_small, save
from pitwall.session import new_output_dir

#: Smaller payloads are stored again rather than revisited.
REVISIT_BYTES = 100
#: Captures per archive file, so that a file fits one task.
FILE_CAPTURES = 10_000
_CRLF = "\r\n"
_RECORDS = ("record_id string, record_type string, concurrent_to string, target_uri string, date string, "
            "payload_digest string, http_headers string, payload binary")


def _record(kind: str | Column, record_id: Column, headers: list[Column], block: Column) -> Column:
    """The text of one record but for the two line ends that close it."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit("WARC/1.1" + _CRLF + "WARC-Type: "), kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id), *headers,
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(_CRLF, *lines), F.lit(_CRLF * 2), block)


def _record_id(kind: str) -> Column:
    digits = F.md5(F.concat_ws("/", F.lit(kind), F.col("page_id").cast("string"), F.col("row").cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def write_archives(pages: DataFrame, date: str = "2025-01-01T00:00:00Z") -> str:
    """Write each page (page_id, url, html) as the records of one capture; returns the folder of gzip archives.

    Of equal payloads of at least ``REVISIT_BYTES`` the one with the smallest
    page_id is stored and the others revisit it.  A null html is an empty
    payload, a null url becomes ``about:blank``.  Rows that repeat a page_id
    are captures of their own.  Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s", "").alias("url"),
                        html.alias("html"), F.octet_length(html).alias("size"), F.sha2(html, 256).alias("digest"))
    repeated = (rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"))
                .where("pages > 1").select("digest", "first_page"))
    rows = join_small(rows, save(repeated, "repeated_payloads"), ["digest"], "left")
    is_revisit = F.coalesce(F.col("page_id") != F.col("first_page"), F.lit(False))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    uri, when = F.concat(F.lit("WARC-Target-URI: "), "url"), F.lit(f"WARC-Date: {date}")
    main = _record_id("response")
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), main)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(_CRLF * 2))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest")
    profile = F.when(is_revisit, F.lit(
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    page = F.coalesce(F.concat(F.lit("page: "), F.col("page_id").cast("string"), F.lit(_CRLF)), F.lit(""))
    records = F.concat_ws(
        _CRLF * 2,
        _record("request", _record_id("request"), [
            uri, when, concurrent, F.lit("Content-Type: application/http; msgtype=request")],
            F.lit(f"GET / HTTP/1.1{_CRLF * 2}")),
        _record(F.when(is_revisit, "revisit").otherwise("response"), main, [
            uri, when, digest, profile, F.lit("Content-Type: application/http; msgtype=response")],
            F.concat(http, F.when(is_revisit, "").otherwise(F.col("html")))),
        _record("metadata", _record_id("metadata"), [
            uri, when, concurrent, F.lit("Content-Type: application/warc-fields")], page))
    path = new_output_dir(pages.sparkSession, "archives")
    (rows.select(records.alias("value")).write.option("lineSep", _CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_CAPTURES).text(path))
    return path


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive, each as a dict of its header fields, its HTTP headers and its payload."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        fields = {}
        for line in archive[at:end].decode("utf-8", "replace").split(_CRLF)[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        begin, at = end + 4, end + 4 + int(fields["content-length"])
        if at > len(archive):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        headers, payload = None, archive[begin:at]
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = payload.partition(b"\r\n\r\n")
            headers = head.decode("utf-8", "replace")
        yield {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
               "concurrent_to": fields.get("warc-concurrent-to"), "target_uri": fields.get("warc-target-uri"),
               "date": fields.get("warc-date"), "payload_digest": fields.get("warc-payload-digest"),
               "http_headers": headers, "payload": payload}


def unzip(data: bytes) -> bytes:
    """All members of a gzip file; other data as it is."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) if parts else data


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder."""
    schema = pa.schema([(x.split()[0], pa.binary() if x.endswith("binary") else pa.string())
                        for x in _RECORDS.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                records = list(parse_records(unzip(content.as_py())))
                for i in range(0, len(records), 2000):
                    yield pa.RecordBatch.from_pylist(records[i:i + 2000], schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: record_id, and the structs response, request and metadata.

    Response and revisit records are joined with the records that name them in
    ``concurrent_to``; a part that an archive lacks is null.
    """
    fields = [x for x in records.columns if x != "concurrent_to"]

    def part(kind: str) -> DataFrame:
        return records.where(F.col("record_type") == kind).select(
            F.col("concurrent_to").alias("record_id"), F.struct(*fields).alias(kind))

    captures = records.where(F.col("record_type").isin("response", "revisit"))
    return (captures.select("record_id", F.struct(*fields).alias("response"))
            .join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left"))


def page_captures(captures: DataFrame) -> DataFrame:
    """What the captures say of each page: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    size = F.regexp_extract("response.http_headers", r"(?i)content-length: *(\d+)", 1).cast("long")
    page = F.regexp_extract("metadata.text", r"page: *(-?\d+)", 1)
    rows = captures.select(
        F.when(page != "", page.cast("long")).alias("page_id"),
        F.coalesce("response.size", size).alias("payload_bytes"),
        F.coalesce("response.sha256", F.regexp_replace("response.payload_digest", "^sha256:", "")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"))
    first = (rows.where("record_type = 'response'").groupBy("payload_digest")
             .agg(F.min("page_id").alias("refers_to")).withColumn("record_type", F.lit("revisit")))
    revisits = rows.where("record_type = 'revisit'").join(first, ["payload_digest", "record_type"], "left")
    return rows.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and say what the archives hold."""
    path = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"))
    is_response = F.col("record_type") == "response"
    # Payloads are summed up before the join, so that only their digests are shuffled.
    records = read_archives(spark, path).select(
        "record_id", "record_type", "concurrent_to", "payload_digest", "http_headers",
        F.when(is_response, F.octet_length("payload").cast("long")).alias("size"),
        F.when(is_response, F.sha2("payload", 256)).alias("sha256"),
        F.when(F.col("record_type") == "metadata", F.col("payload").cast("string")).alias("text"))
    return page_captures(assemble_captures(save(records, "archive_records")))
