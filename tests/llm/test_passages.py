import re

import pytest
from basketlens.llm import passages
from basketlens.llm.passages import remove_repeated_passages


def brute_force(rows, window=13):
    split = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first = {}
    for doc, words in split:
        if doc is not None:
            for i in range(len(words) - window + 1):
                key = tuple(words[i:i + window])
                first[key] = min(doc, first.get(key, doc))
    found = []
    for doc, words in split:
        gone = {j for i in range(len(words) - window + 1) if doc is not None and first[tuple(words[i:i + window])] < doc for j in range(i, i + window)}
        found.append((doc, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(found, key=str)


@pytest.mark.parametrize("chars", [24_000_000, 20_000])
def test_against_every_window(spark, small_dir, monkeypatch, chars):
    monkeypatch.setattr(passages, "BLOCK_CHARS", chars)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    run = [f"w{i}" for i in range(40)]  # made-up passages that overlap in exactly 12, 13 and more words
    rows += [(9000, " ".join(run)), (9001, "a " + " ".join(run[5:17]) + " b"), (9002, "a\n" + "\t".join(run[5:18]) + " b"),
             (9003, " ".join(run[20:] + ["x"] + run[:20])), (9004, None), (9005, ""), (9006, " ".join(run)), (9006, " ".join(run[1:])),
             (None, " ".join(run)), (9007, "la " * 40), (9008, "la " * 30), (9009, "é " * 12)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, known string").repartition(3)
    found = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r.kept_text) for r in remove_repeated_passages(docs).collect()]
    assert sorted(found, key=str) == brute_force(rows)


def test_an_id_with_a_copied_and_a_new_text(spark):
    old, new = (" ".join(f"{letter}{i}" for i in range(20)) for letter in "ab")  # made-up texts
    rows = [(1, old), (2, old), (2, new), (3, "c " + new)]
    found = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r.kept_text)
             for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found, key=str) == brute_force(rows) == [(1, 20, 0, old), (2, 20, 0, new), (2, 20, 20, ""), (3, 21, 20, "c")]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
