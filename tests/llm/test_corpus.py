from pyspark.sql import functions as F

from kerbline.llm.corpus import (
    sample_labelled_docs,
    map_partitions,
    select_texts,
    bloom_filter_texts,
)
from tests.llm.corpora import make_labels


def make_numbered_docs(spark, count, text="x"):
    return spark.range(0, count, 1, 1).toDF("doc_id").withColumn("text", F.lit(text))


def test_arrow_batch_size_is_capped_unless_configured(spark):
    def get_max_batch_size(session):
        texts = select_texts(make_numbered_docs(session, 2000, "x" * 10_000))
        sizes = map_partitions(
            texts, lambda batches: ({"n": [len(b)]} for b in batches), "n int"
        )
        return max(sizes.collect()).n

    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "30m")
    assert (
        get_max_batch_size(default_session) < 600
        and get_max_batch_size(configured_session) == 2000
    )


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    texts = make_numbered_docs(spark, 20_000)
    target_docs = texts.filter("doc_id % 100 = 0")
    assert 200 <= bloom_filter_texts(texts, target_docs).count() < 210
    monkeypatch.setattr("kerbline.llm.corpus._FILTER_WORDS", 2)
    assert target_docs.exceptAll(bloom_filter_texts(texts, target_docs)).isEmpty()


def test_sample_respects_size_limit_and_ignores_null_labels(spark):
    labels = make_labels(
        spark, "flag", [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (4, 1)]
    )
    sample = sample_labelled_docs(
        make_numbered_docs(spark, 9), labels, "flag", size=9
    ).select("doc_id", "label")
    assert sorted(sample.collect()) == [(1, True), (3, False), (4, True)]
    assert (
        sample_labelled_docs(
            make_numbered_docs(spark, 9), labels, "flag", size=2
        ).count()
        == 2
    )
