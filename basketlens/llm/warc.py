"""Web archives (WARC files) that are written and read through an index.

The index comes first: it fixes the archive, offset and length of every record before one is
written, and names its URL and digest.  A reader picks records from the index alone, sorts
them by place, joins neighbours into long byte ranges and fetches only those.

Pages with equal payloads are stored once; the others point to that record.  Spark's text
writer makes the archives, with the empty line that ends a WARC record as its line separator,
so a lost task leaves no half-written file.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.staging import materialize
from basketlens.session import scratch_path, ship_package

#: Bytes of payload per archive, on average.
ARCHIVE_BYTES = 64 << 20
#: Bytes that one read fetches at most, unless a single record is longer.
RANGE_BYTES = 8 << 20
#: Unwanted bytes between two records that are read along rather than skipped.
GAP_BYTES = 64 << 10
LINE, END = "\r\n", "\r\n\r\n"
_RECORD = ("record_type string, record_id string, url string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32.  Five hexadecimal digits make four of base 32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


@F.arrow_udf(T.BinaryType())
def _packed(payloads: pa.Array) -> pa.Array:
    """Payloads compressed for the way between tasks: far smaller than what the shuffle makes of them."""
    return pa.array([p.as_py() and zlib.compress(p.as_buffer(), 1) for p in payloads], pa.binary())


@F.arrow_udf(T.StringType())
def _unpacked(payloads: pa.Array) -> pa.Array:
    return pa.array([zlib.decompress(p.as_buffer()) if p.as_py() else b"" for p in payloads], pa.binary()).view(pa.string())


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def record_head(captured_at: str) -> Column:
    """All of a record before its payload, from the columns of the index."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.concat_ws(
        LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))), F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block.cast("string"))), F.lit(END), http)


def build_index(pages: DataFrame, archives: int, least_bytes: int, captured_at: str) -> DataFrame:
    """Place, URL and digest of the record of every page, before any is written.

    ``pages`` has ``page_id, url, payload_digest, payload_bytes, archive``.
    """
    largest = (pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
               .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    refers_to = F.when((F.col("payload_bytes") >= least_bytes) & ~F.col("kept_id").eqNullSafe(F.col("page_id")), F.col("kept_id"))
    rows = pages.join(largest, "payload_digest", "left").withColumn("refers_to", refers_to).drop("kept_id")
    size = F.octet_length(record_head(captured_at)) + len(END) + F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    before = Window.partitionBy("archive").orderBy("page_id", "payload_digest", "url").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("length", size.cast("long")).repartition(archives, "archive")
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select("archive", "offset", "length", "page_id", "url", "payload_digest", "payload_bytes", "refers_to"))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 0, captured_at: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one WARC record per page below ``path``, a new folder, and return the stored index.

    Of the pages whose equal payloads have ``least_bytes`` or more, the one with the largest id
    is a ``response`` with its payload and the others are ``revisit`` records that name it;
    shorter payloads are always stored.  Null payloads count as empty.  Rows that share the
    largest id and the payload are all responses; rows without an id revisit one that has an
    id, if there is one.  Line breaks in URLs are percent-encoded and a missing URL is left out.
    Other columns are ignored; an empty table gives an empty index.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    total = rows.agg(F.sum(F.octet_length("payload").cast("long"))).first()[0] or 0
    archives = max(1, math.ceil(total / archive_bytes))
    rows = rows.withColumn("payload_digest", payload_digest(F.col("payload")))
    rows = rows.withColumn("archive", F.pmod(F.xxhash64("page_id", "payload_digest"), F.lit(archives)).cast("int"))
    slim = rows.select("page_id", "url", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"), "archive")
    index = materialize(build_index(slim, archives, least_bytes, captured_at), "warc-index", f"{path}/index")
    # What the index says about a page reaches its payload in the one shuffle that deals out the archives.
    known = (index.where("refers_to is not null").groupBy("archive", "page_id", "payload_digest").agg(F.max("refers_to").alias("refers_to")))
    same_page = Window.partitionBy("archive", "page_id", "payload_digest")
    sent = rows.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload", _packed("payload"))
    records = (sent.unionByName(known, allowMissingColumns=True).repartition(archives, "archive")
               .withColumn("refers_to", F.max("refers_to").over(same_page)).where("payload_bytes is not null"))
    body = _unpacked(F.when(F.col("refers_to").isNull(), F.col("payload")))
    (records.sortWithinPartitions("archive", "page_id", "payload_digest", "url")
     .select("archive", F.concat(record_head(captured_at), body).alias("record"))
     .write.partitionBy("archive").option("lineSep", END).option("compression", "none").text(f"{path}/archives"))
    return index


def byte_ranges(selected: DataFrame, range_bytes: int = RANGE_BYTES, gap_bytes: int = GAP_BYTES) -> DataFrame:
    """``archive, first, last, places``: stretches that cover the selected index rows.

    Records that lie at most ``gap_bytes`` apart share a stretch; stretches end at every
    ``range_bytes``, so that long ones are read by several tasks.
    """
    by_place = Window.partitionBy("archive").orderBy("offset")
    before = F.lag(F.struct((F.col("offset") + F.col("length")).alias("end"), F.floor(F.col("offset") / range_bytes).alias("part"))).over(by_place)
    opens = before.isNull() | (F.col("offset") - before["end"] > gap_bytes) | (F.floor(F.col("offset") / range_bytes) != before["part"])
    numbered = (selected.select("archive", "offset", "length").distinct().withColumn("opens", opens.cast("int"))
                .withColumn("stretch", F.sum("opens").over(by_place)))
    return (numbered.groupBy("archive", "stretch")
            .agg(F.min("offset").alias("first"), F.max(F.col("offset") + F.col("length")).alias("last"),
                 F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("places")).drop("stretch"))


def parse_record(record: bytes) -> tuple:
    """The columns of ``read_records`` from the bytes of one record."""
    head, _, block = record[:-len(END)].partition(END.encode())
    http, _, payload = block.partition(END.encode())
    fields = dict(line.split(": ", 1) for part in (http, head) for line in part.decode().split(LINE)[1:])
    # Both heads have a Content-Length; the HTTP one is that of the full payload.
    full_bytes = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind = fields["WARC-Type"]
    return (kind, fields["WARC-Record-ID"][1:-1], fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To", "<>")[1:-1] or None,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), full_bytes, payload if kind == "response" else None)


def read_records(selected: DataFrame, path: str, range_bytes: int = RANGE_BYTES, gap_bytes: int = GAP_BYTES) -> DataFrame:
    """The records of the selected index rows, read from the archives below ``path``.

    Columns: ``record_type, record_id, url, refers_to, payload_digest, payload_bytes, payload``.
    Revisits have no payload of their own; size and digest are those of the page.  Any file
    system that pyarrow knows by its URI will do.
    """
    spark = selected.sparkSession
    ship_package(spark)
    total = selected.agg(F.sum("length")).first()[0]
    if not total:
        return spark.createDataFrame([], _RECORD)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{path}/archives")
             .select("path", F.regexp_extract("path", r"archive=(\d+)/[^/]*$", 1).cast("int").alias("archive")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.binary() if name == "payload" else pa.int64() if name == "payload_bytes" else pa.string())
                            for name in (column.split()[0] for column in _RECORD.split(", "))])
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                store, place = _open(row["path"])
                with store.open_input_file(place) as archive:
                    data = archive.read_at(row["last"] - row["first"], row["first"])
                found = [parse_record(data[p["offset"] - row["first"]:p["offset"] - row["first"] + p["length"]]) for p in row["places"]]
                yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)

    # The ranges are small rows that stand for much data, so they are dealt out by the bytes to read.
    return (byte_ranges(selected, range_bytes, gap_bytes).join(files, "archive")
            .repartition(math.ceil(total / range_bytes), "archive", "first").mapInArrow(fetch, _RECORD))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), unquote(re.sub("^file:/+", "/", uri))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read all records back and report what each one holds."""
    path = scratch_path(spark, "warc")
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    return read_records(index, path).select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, payload_digest(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
