"""The corpus pipeline keeps clean documents and applies every stage's decisions."""

import corpus_pipeline


def test_stages_keep_what_is_clean(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.where("lossless").count() == found.count()
    assert 0.5 * docs.count() < found.count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).isEmpty()


def test_stages_take_an_empty_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
