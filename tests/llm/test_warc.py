import base64
import hashlib
from collections import defaultdict

import pytest
from basketlens.llm.warc import archived_pages, byte_ranges, read_records, write_archives
from basketlens.session import scratch_path
from pyspark.sql import functions as F


def by_hand(pages, least_bytes=0):
    """``page_id, payload bytes, digest, type, refers_to`` of every page, from plain lists."""
    groups = defaultdict(list)
    for page_id, _, html in pages:
        groups[html or ""].append(page_id)
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        ids = [i for i in groups[html or ""] if i is not None]
        kept = max(ids) if ids and len(payload) >= least_bytes else page_id
        rows.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "response" if kept == page_id else "revisit", None if kept == page_id else kept))
    return sorted(rows, key=str)


# Made-up pages: line breaks that look like the end of a record, and damaged addresses.
ODD = [(1, "http://a.example/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://a.example/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n"),
       (4, "", None), (5, "u", ""), (6, "ü: é", "é😀\x00"), (7, "u", "<p>x</p>"), (7, "u", "<p>x</p>"), (7, "u", "other"),
       (None, "u", "<p>x</p>"), (None, "u", "nobody"), (-8, "u", "long " * 50_000), (9, "u", "\r\n"), (10, "u", "\r\n")]


@pytest.mark.parametrize("least_bytes, archive_bytes", [(0, 1 << 20), (8, 60_000), (9, 60_000)])
def test_round_trip(spark, least_bytes, archive_bytes):
    pages = spark.createDataFrame([(*row, 0) for row in ODD], "page_id long, url string, html string, archive int").repartition(3)
    path = scratch_path(spark, "warc-test")
    index = write_archives(pages, path, least_bytes=least_bytes, archive_bytes=archive_bytes)
    records = read_records(index, path).collect()
    found = [(None if r.record_id == "urn:page:" else int(r.record_id[9:]), r.payload_bytes, r.payload_digest, r.record_type,
              r.refers_to and int(r.refers_to[9:])) for r in records]
    assert sorted(found, key=str) == by_hand(ODD, least_bytes)
    payloads = {r.payload_digest: (r.payload and bytes(r.payload)) or b"" for r in records if r.record_type == "response"}
    assert set(payloads.values()) == {(html or "").encode() for _, _, html in ODD}
    assert {r.url for r in records if r.record_id == "urn:page:3"} == {"http://a.example/%0D%0AWARC-Type: x"}


def test_archives_are_gapless_and_selection_reads_few_ranges(spark, small_dir):
    path = scratch_path(spark, "warc-test")
    index = write_archives(spark.read.parquet(f"{small_dir}/pages.parquet"), path, archive_bytes=50_000)
    rows = sorted(map(tuple, index.select("archive", "offset", "length").collect()))
    sizes = {int(r.path.split("archive=")[1].split("/")[0]): r.length
             for r in spark.read.format("binaryFile").load(f"{path}/archives/*").select("path", "length").collect()}
    assert len(sizes) > 1
    for archive, size in sizes.items():
        places = [(offset, offset + length) for a, offset, length in rows if a == archive]
        assert places[0][0] == 0 and places[-1][1] == size
        assert all(end == start for (_, end), (start, _) in zip(places, places[1:], strict=False))
    chosen = index.where("page_id % 5 = 0")
    assert read_records(chosen, path, gap_bytes=0).count() == chosen.count()
    assert byte_ranges(index).count() == len(sizes)
    some = byte_ranges(chosen, gap_bytes=0).agg(F.sum(F.col("last") - F.col("first"))).first()[0]
    assert some == chosen.agg(F.sum("length")).first()[0]


def test_whole_table_and_empty_table(spark, small_dir):
    pages = [tuple(r) for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, archived_pages(spark, small_dir).collect()), key=str) == by_hand(pages)
    path = scratch_path(spark, "warc-test")
    none = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert none.count() == 0 and read_records(none, path).count() == 0
