import os

import corpus_pipeline
from tests.conftest import sf


def test_stages_keep_columns_and_only_drop_rows(spark):
    folder = sf("odd")
    docs = given = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == given.columns, name
        assert docs.join(given, "doc_id", "left_anti").count() == 0
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2, "most documents are clean"
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert mixed.columns == [*given.columns, "copies"] and 0 < mixed.count() <= sizes[-1]
    for name, stage in corpus_pipeline.STAGES:  # nothing to do is no error
        assert stage(spark, given.limit(0), folder).count() == 0, name
