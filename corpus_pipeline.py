"""From raw documents to packed training sequences.

Documents of poor quality go, then all but one of each group of near-duplicates; personal
data gets pseudonyms; sources are mixed to their target weights; the rest is packed.  Each
stage is a function of ``(spark, docs, data_dir)``, whose result is stored before the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm import cotraining, mixing, near_duplicates, packing, pseudonyms
from basketlens.operators.staging import materialize


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id isn't among those turned away."""
    gone = verdicts.where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def reject_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the co-trained classifier doesn't turn away."""
    labels = cotraining.training_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _keep(docs, cotraining.classify_quality(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, once."""
    groups = near_duplicates.near_duplicates(docs)
    kept = _keep(docs, groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = (kept.join(repeated, "doc_id", "left_semi")
            .withColumn("_nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))).where("_nth = 1"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data, and their new length."""
    clean = pseudonyms.replace_personal_data(docs, pseudonyms.EXAMPLE_KEY)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    sized = docs.withColumn("_words", mixing.word_count("text"))
    return mixing.take_copies(sized, mixing.mix_to_weights(sized, size_column="_words"), size_column="_words").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    return packing.pack_along_curve(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", reject_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
