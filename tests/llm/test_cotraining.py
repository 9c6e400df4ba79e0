import random

import numpy as np
from basketlens.llm import words
from basketlens.llm.cotraining import TEXT_SLOTS, _selected, classify_quality, fit_classifier, training_labels
from pyspark.sql import functions as F


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = training_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = classify_quality(docs, labels.where(~held)).cache()
    assert found.count() == docs.count()
    judged = found.join(labels.where(held), "doc_id")
    rates = {r.good: r.kept for r in judged.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.97 and rates[0] < 0.5
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").select("doc_id")
    kept = judged.join(toxic, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").groupBy(F.col("lang") == "en").agg(F.avg(F.col("kept").cast("int")))
    assert all(share < 0.5 for _, share in kept.collect())


def test_a_word_of_unlabelled_documents_alone_is_learnt(spark):
    """Made-up pages: the page view knows the bad source, whose unlabelled texts share a word that no labelled text has."""
    draw = random.Random(3)
    common = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(4000):
        bad, labelled = draw.random() < 0.25, i < 1500
        text = draw.choices(common, k=40) + (["nasty"] if bad and draw.random() < 0.5 else [])
        text += ["zorgle"] if bad and not labelled and draw.random() < 0.5 else []
        rows.append((i, " ".join(text), "spam" if bad else draw.choice("abc"), "en", int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good int").repartition(5)
    model = fit_classifier(_selected(docs, "doc_id", "text", ["source", "lang"]), docs.where("doc_id < 1500").select("doc_id", "good"))
    slot = {word: int(words.hashes_of(word)[0] % np.uint64(TEXT_SLOTS)) for word in ("zorgle", "word7")}
    assert model.fitted[0][slot["zorgle"]] == 0 and model.taught[0][slot["zorgle"]] < -1
    assert model.taught[0][slot["word7"]] == 0 and model.calibration[0][1] >= 0


def test_odd_rows(spark):
    rows = [(i, None if i % 7 == 0 else "good text here " * (i % 5) if i % 2 else "BAD!! ### " * (i % 5), None if i % 3 else "s", "en", 1.0) for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, source string, lang string, good double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 40)] + [(3, None), (999, 1)], "doc_id long, good int")
    assert classify_quality(docs, labels).where("good_chance between 0 and 1").count() == 62
    assert classify_quality(docs, labels.limit(0)).where("kept").count() == 62
    assert classify_quality(docs.limit(0), labels).count() == 0
