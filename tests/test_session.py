"""Tests for Spark session configuration and broadcast size checks."""

from pyspark.sql.functions import col, lit, repeat

from strata.operators.joins import bloom_prefilter
from strata.plans.size import estimated_bytes, fits_broadcast
from strata.storage.layout import MEBIBYTE
from strata.storage.scratch import materialize
from tests.compare import plan, values


def test_session_enables_aqe_and_disables_spark_ui(spark):
    for feature in ("enabled", "coalescePartitions.enabled", "skewJoin.enabled"):
        assert spark.conf.get(f"spark.sql.adaptive.{feature}") == "true"
    assert "AdaptiveSparkPlan" in plan(spark.range(9).groupBy(col("id") % 2).count())
    assert spark.sparkContext.uiWebUrl is None


def test_fits_broadcast_accounts_for_uncompressed_string_size(spark):
    names = materialize(spark.range(250_000).withColumn("name", repeat(lit("x"), 1000)))
    assert estimated_bytes(names) < 10 * MEBIBYTE
    assert not fits_broadcast(names)
    assert fits_broadcast(names.select("id"))


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    source_df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100).select(col("id").cast("int"))
    candidate_ids = values(bloom_prefilter(source_df, keys_df, "id"), "id")
    assert (
        set(range(0, 100_000, 100)) <= set(candidate_ids) and len(candidate_ids) < 1_200
    )
    assert bloom_prefilter(
        source_df, keys_df, "id", how="left_anti"
    ).count() == 100_000 - len(candidate_ids)
