"""Tests for the batch size set when repartitioning documents for text processing."""

from presslens.llm.tables import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, repartition_texts


def test_repartition_texts_sets_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(BATCH_BYTES_CONFIG_KEY, "123456")
    for session in (default_session, tuned_session):
        repartition_texts(session.range(1).toDF("doc_id"))
    assert (
        default_session.conf.get(BATCH_BYTES_CONFIG_KEY),
        tuned_session.conf.get(BATCH_BYTES_CONFIG_KEY),
    ) == (str(BATCH_BYTES), "123456")
