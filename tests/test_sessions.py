"""Tests that shuffle cleanup is enabled in a separate session without modifying the caller's session."""

from pyspark.sql import functions as F

from tacholab.operators.ordered import rows_per_task
from tacholab.runtime.scratch import get_shared_folder, materialize_with_total
from tacholab.runtime.session import (
    SHUFFLE_CLEANUP_SETTING,
    create_shuffle_cleanup_session,
    with_shuffle_cleanup,
)


def test_cleanup_session_inherits_config_without_modifying_parent(spark, tiny_tasks):
    original_conf = spark.conf.getAll
    df = with_shuffle_cleanup(spark.range(5))
    cleanup_session = df.sparkSession
    assert cleanup_session.conf.getAll == original_conf | {
        SHUFFLE_CLEANUP_SETTING: "true"
    }
    assert rows_per_task(df) == 40 and get_shared_folder(
        cleanup_session
    ) == get_shared_folder(spark)
    assert spark.conf.getAll == original_conf and not spark.catalog.listTables(
        "global_temp", "handed_over_*"
    )
    assert sorted(row.id for row in df.collect()) == list(range(5))


def test_respects_explicit_shuffle_cleanup_setting(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    df = session.range(5)
    assert (
        create_shuffle_cleanup_session(session) is session
        and with_shuffle_cleanup(df) is df
    )


def test_materialized_cleanup_session_results_can_be_joined_in_parent_session(spark):
    df = spark.range(100).withColumn("digit", F.col("id") % 10)
    counts_df, n_digits = materialize_with_total(
        with_shuffle_cleanup(df).groupBy("digit").count(), "counts"
    )
    joined_df = df.join(counts_df, "digit")
    assert n_digits == 10 and joined_df.sparkSession is spark
    assert joined_df.agg(F.sum("count")).first()[0] == 1000
