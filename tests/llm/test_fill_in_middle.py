import hashlib
import re

import numpy as np
from basketlens.llm.fill_in_middle import SkipList, fill_in_middle, infilling_documents, restored
from pyspark.sql import functions as F

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text):
    """The expected row, by cutting a plain list of units."""
    text = text or ""
    units = UNITS.findall(text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_search_reaches_every_rank():
    widths = np.random.default_rng(1).integers(1, 9, 5000)
    for count in (0, 1, 15, 16, 17, 256, 257, 5000):
        units, ends = SkipList(widths[:count]), np.concatenate([[0], np.cumsum(widths[:count])])
        assert all(units.code_points_before(rank) == ends[rank] for rank in range(0, count + 1, 1 + count // 300))


def test_against_a_list_of_units(spark):
    odd = ["", None, " ", "\t\n", "a", " a ", "é😀 ü x y\n", "<P", "x <P> y", "<S>", "a<M>b", "<", "<P <S <M", "\x0b\x0c\x1c\x85 z",
           "wort " * 70_000, "é " * 999, "\\E.*$1 \\Q"]
    rows = [(i * len(odd) + j, text, "x") for i in range(12) for j, text in enumerate(odd)]
    rows += [(7, "same id", "x"), (7, "same id", "x"), (None, "no id at all", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    done = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in done), key=str) == sorted((by_hand(*row[:2]) for row in rows), key=str)
    assert {r.form for r in done} == {"plain", "spm", "psm"}
    text_of = {(row[0], by_hand(*row[:2])[5]): row[1] or "" for row in rows}
    assert all(r.back == text_of[r.doc_id, r.output] for r in done)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_digests_of_whole_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = infilling_documents(spark, small_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = by_hand(row.doc_id, texts[row.doc_id])
        assert tuple(row)[:5] == expected[:5]
        assert row.output_sha256 == hashlib.sha256(expected[5].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
