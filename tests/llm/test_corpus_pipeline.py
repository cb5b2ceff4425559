import os
import sys

from compare import data_dir

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_on_odd_rows(spark):
    base = data_dir("odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        n = kept.count()
        assert 0 < n <= docs.count()
        docs = kept
    packed = corpus_pipeline.pack(spark, docs, base)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents(spark):
    base = data_dir("odd")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    assert all(stage(spark, docs, base).count() == 0 for _, stage in corpus_pipeline.STAGES)
