from helpers import data_dir

import corpus_pipeline


def test_stages_keep_the_columns_and_end_with_token_ids(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir("odd"))
    assert result.columns == [*docs.columns, "ids"]
    assert 0 < result.count() < docs.count() and result.where("size(ids) = 0").count() == 0
