"""Write web captures as WARC archives and read them back as one row per capture.

A capture is a transaction of three records: the request, the response (or a
revisit, when an earlier capture has the same payload) and metadata about both.
The request and metadata name the response in WARC-Concurrent-To, which is what
puts a transaction together again, wherever its records lie.

Records end in an empty line, so Spark's text writer stores them byte for byte with
a line feed as separator, on any file system it knows. Archive files are compressed whole.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import pin

CRLF = "\r\n"
#: Archive files hold about this many bytes before compression, because a file is read by one task.
FILE_BYTES = 32 << 20
_RECORD = "record_id string, type string, concurrent_to string, refers_to string, digest string, uri string, content binary"


def base32(hex_digest: Column) -> Column:
    """A SHA-1 from hexadecimal to upper-case base32: each five hex digits are four base32 digits."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, uri: Column, content: Column, media: str, **extra: Column) -> Column:
    """One record without its last line feed, which the writer adds. Headers whose value is null are left out."""
    headers = {"WARC-Type": F.lit(kind), "WARC-Record-ID": F.concat(F.lit("<"), record_id, F.lit(">")), "WARC-Date": F.lit("1970-01-01T00:00:00Z"),
               "WARC-Target-URI": uri, "Content-Type": F.lit(media), **{k.replace("_", "-"): v for k, v in extra.items()},
               "Content-Length": F.octet_length(content).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), content, F.lit(CRLF + "\r"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write three records per page to WARC files under ``path``.

    Pages have page_id (unique), url and html. The payload is the html in UTF-8; null
    is empty. Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the smallest page_id is stored as response and the others refer to it; smaller
    payloads are all stored. Line breaks in a url become spaces; a null url has no
    header. Rows without a page_id are not captures and are left out.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.where("page_id IS NOT NULL").select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), html.alias("html"),
                                                     F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    # Who repeats whom is decided on stored digests alone; the html is shuffled once, into the archive files.
    sizes = pin(sized.select("page_id", "digest", "bytes"))
    digests = sizes.where(F.col("bytes") >= min_revisit_bytes)
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = digests.join(firsts, "digest").where("first < page_id").select("page_id", "digest", "first").distinct()
    total = sizes.agg(F.sum(F.col("bytes") + 1500)).first()[0] or 0
    files, row = max(1, -(-total // FILE_BYTES)), ["page_id", "digest"]
    known = sized.repartition(files, *row).join(revisits.repartition(files, *row), row, "left")
    name = F.concat(F.lit("urn:capture:"), F.col("page_id").cast("string"))
    digest, uri, bare = F.concat(F.lit("sha1:"), base32(F.col("digest"))), F.col("url"), F.concat(F.lit("<"), name, F.lit(">"))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("bytes").cast("string"), F.lit(CRLF * 2))
    again = F.col("first").isNotNull()
    answer = F.when(again, _record("revisit", name, uri, head, "application/http; msgtype=response", WARC_Payload_Digest=digest,
                                   WARC_Refers_To=F.concat(F.lit("<urn:capture:"), F.col("first").cast("string"), F.lit(">")),
                                   WARC_Profile=F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(
        _record("response", name, uri, F.concat(head, F.col("html")), "application/http; msgtype=response", WARC_Payload_Digest=digest))
    asked = _record("request", F.concat(name, F.lit(":request")), uri, F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}")),
                    "application/http; msgtype=request", WARC_Concurrent_To=bare)
    about = _record("metadata", F.concat(name, F.lit(":metadata")), uri, F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(CRLF)),
                    "application/warc-fields", WARC_Concurrent_To=bare)
    records = known.select(F.explode(F.array(asked, answer, about)).alias("value"))
    records.write.option("lineSep", "\n").text(path, compression="gzip")


def parse(data: bytes) -> Iterator[dict]:
    """The records of an archive, found by their Content-Length; gzip members are unpacked first."""
    if data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8", "replace").split(CRLF)[1:]
        fields = {k.strip().lower(): v.strip() for k, v in (x.split(":", 1) for x in lines if ":" in x)}
        at = end + 4 + int(fields["content-length"])
        named = {k: fields.get(f"warc-{k}", "").strip("<>") or None for k in ("record-id", "concurrent-to", "refers-to")}
        yield {"record_id": named["record-id"], "type": fields.get("warc-type"), "concurrent_to": named["concurrent-to"], "refers_to": named["refers-to"],
               "digest": fields.get("warc-payload-digest"), "uri": fields.get("warc-target-uri"), "content": data[end + 4:at]}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``; a file is held in memory by the task that reads it."""
    kinds = pa.schema([(f.split()[0], pa.binary() if f.endswith("binary") else pa.string()) for f in _RECORD.split(", ")])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in parse(content.as_py()):
                    rows.append(record)
                    size += len(record["content"])
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(split, _RECORD)


def without_payloads(records: DataFrame) -> DataFrame:
    """Records with payload_bytes and payload_digest in place of the payloads, so that joining them moves no pages.

    A response's are measured on the bytes read, a revisit's are those that it states. Requests and metadata keep their content.
    """
    kind, content = F.col("type"), F.col("content").cast("string")
    head = F.substring_index(content, CRLF * 2, 1)
    payload = F.substring(F.col("content"), F.octet_length(head) + 5, F.octet_length("content"))
    stated = F.regexp_extract(head, r"Content-Length: (\d+)", 1).cast("long")
    size = F.when(kind == "response", F.octet_length(payload).cast("long")).when(kind == "revisit", stated)
    # The digest is a column of its own first: written into its eight base32 parts, it would be computed for each.
    hashed = records.withColumns({"payload_bytes": size, "_sha1": F.when(kind == "response", F.sha1(payload)), "content": F.when(kind.isin("request", "metadata"), F.col("content"))})
    stated_digest = F.when(kind == "revisit", F.substring_index("digest", ":", -1))
    return hashed.withColumn("payload_digest", F.coalesce(base32(F.col("_sha1")), stated_digest)).drop("_sha1")


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: record_id, and the request, response and metadata records as structs.

    The response is the record that others are concurrent to, of type response or
    revisit; a missing request or metadata record is null.
    """
    whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    answers = records.where("type IN ('response', 'revisit')").select("record_id", whole.alias("response"))
    rest = records.where("type IN ('request', 'metadata')").groupBy(F.col("concurrent_to").alias("of")).agg(
        F.first(F.when(F.col("type") == "request", whole), True).alias("request"), F.first(F.when(F.col("type") == "metadata", whole), True).alias("metadata"))
    return answers.join(rest, F.col("record_id") == F.col("of"), "left").select("record_id", "request", "response", "metadata")
