import re
from collections import Counter

import numpy as np
from basketlens.llm.boosting import fit_trees
from basketlens.llm.quality_rules import document_statistics, judge_quality
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    text = text or ""
    words, lines = re.findall(WORD, text), [line for line in text.split("\n") if re.search(WORD, line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_by_hand(spark, small_dir):
    stored = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    texts = [*stored, None, "", " \n\n ", "a\na\n a\na", "\nx", "é# é# é# é#\x0b|", "one", "a b a b a b", "end\n", "end\nend"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for row in document_statistics(docs).collect():
        assert list(row)[1:6] == counts(texts[row.doc_id]), repr(texts[row.doc_id])


def test_trees_keep_the_order():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    good = (rows[:, 0] + 0.5 * np.sin(9 * rows[:, 1]) + rng.normal(0, 0.2, 4000) > 0.5).astype(float)
    trees = fit_trees(rows, good, np.array([1, 0, -1]))
    fresh = rng.random((500, 3))
    truth = fresh[:, 0] + 0.5 * np.sin(9 * fresh[:, 1]) > 0.5
    assert ((trees.log_odds(fresh) > 0) == truth).mean() > 0.88
    higher = fresh.copy()
    higher[:, 0] = np.minimum(1, higher[:, 0] + 0.2)
    assert (trees.log_odds(higher) >= trees.log_odds(fresh) - 1e-9).all()
    higher = fresh.copy()
    higher[:, 2] += 0.3
    assert (trees.log_odds(higher) <= trees.log_odds(fresh) + 1e-9).all()


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    found = judge_quality(docs, labels.where(~held)).where("not base_failed").join(labels.where(held), "doc_id")
    right, total = found.agg(F.avg((F.col("kept") == (F.col("good") == 1)).cast("int")), F.count("*")).first()
    assert total > 60 and right > 0.9


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words " * 3), (2, " ".join(map(str, range(80)))), (3, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, good int")
    assert {r.doc_id: r.kept for r in judge_quality(docs, none).collect()} == {1: False, 2: True, 3: False}
    assert judge_quality(docs.limit(0), none).count() == 0
