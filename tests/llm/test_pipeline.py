import corpus_pipeline
import pytest


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kinds, counts = docs.dtypes, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).cache()
        assert docs.dtypes == kinds
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] and counts[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
