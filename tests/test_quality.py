"""Tests for data quality rules, quality gates, schema enforcement and quarantine."""

import pytest
from pyspark.sql.functions import col, lit

from strata.errors import SchemaMismatchError
from strata.model import CUSTOMERS
from strata.quality.profile import approximate_cardinality
from strata.quality.quarantine import quarantine_rows
from strata.quality.rules import (
    QualityGateError,
    Rule,
    evaluate_rules,
    run_quality_gate,
    has_length,
    not_null,
    unique,
)
from strata.quality.schemas import enforce_schema
from strata.session import create_local_dataframe
from strata.storage.table import Table
from tests.compare import rows

RECORDS = [(1, "1-2"), (1, "34"), (2, "34"), (3, None), (None, "56")]
RULES = [
    Rule("small", "a < 3"),
    unique("a_unique", "a"),
    unique("b_unique", "b"),
    has_length("two_characters", "b", 2),
    has_length("two_digits", "b", 2, digits_only=True),
    not_null("mostly_filled", "b", share="> 0.7"),
    not_null("nearly_filled", "b", share="> 0.8"),
]


@pytest.fixture
def df(spark):
    return create_local_dataframe(spark, RECORDS, "a int, b string")


def test_nulls_and_all_rows_with_duplicate_keys_count_as_failures(df, either_join):
    assert {
        row.rule: (row.failed, row.passed)
        for row in evaluate_rules(df, RULES).collect()
    } == {
        "small": (2, False),
        "a_unique": (3, False),
        "b_unique": (3, False),
        "two_characters": (2, False),
        "two_digits": (1, False),
        "mostly_filled": (1, True),
        "nearly_filled": (1, False),
    }


def test_empty_dataframe_passes_all_rules(df):
    assert set(rows(evaluate_rules(df.limit(0), RULES).drop("rule"))) == {
        (0, 0, 1.0, True)
    }


def test_quality_gate_counts_each_failed_row_once(df):
    result = run_quality_gate(df, RULES[:2], on_fail="alert")
    assert (result.n_checked, result.n_failed) == (5, 4)
    assert result.failed_rules == ("small", "a_unique")
    assert run_quality_gate(df.filter("a = 2"), RULES).outcome == "passed"
    with pytest.raises(ValueError, match="on_fail"):
        run_quality_gate(df, RULES, on_fail="ignore")


def test_enforce_schema_checks_names_types_and_nullability(spark):
    customers_df = create_local_dataframe(
        spark, [(1, "Ana", None)], CUSTOMERS.schema.toNullable()
    )
    assert enforce_schema(customers_df, CUSTOMERS.schema) is customers_df
    drifted_df = customers_df.withColumn("nome", lit(1)).withColumnRenamed(
        "regiao", "uf"
    )
    with pytest.raises(
        SchemaMismatchError, match="nome is int.*regiao is missing.*uf is not expected"
    ):
        enforce_schema(drifted_df, CUSTOMERS.schema)
    with pytest.raises(QualityGateError, match="id_cliente_not_null"):
        enforce_schema(customers_df.replace(1, None), CUSTOMERS.schema)


def test_quarantine_separates_invalid_rows_and_is_idempotent(spark, df, table):
    failure_conditions = {"no_b": col("b").isNull(), "large": col("a") > 1}
    quarantine = Table.scratch(spark)
    for _ in range(2):
        quarantine_rows(
            df.union(df.filter("a = 3")), failure_conditions, table, quarantine
        )
    assert rows(table.read()) == [(None, "56"), (1, "1-2"), (1, "34")]
    assert rows(quarantine.read()) == [
        (2, "34", "large"),
        *[(3, None, "no_b,large")] * 2,
    ]


def test_cardinality_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    ids = spark.range(50_000, numPartitions=1).withColumn(
        "empty", lit(None).cast("string")
    )
    baseline, with_duplicates = (
        rows(approximate_cardinality(df, ids.columns).drop("n_values"))
        for df in (ids, ids.union(ids).repartition(5))
    )
    assert (
        baseline
        == with_duplicates
        == [("empty", 0), ("id", pytest.approx(50_000, rel=0.05))]
    )
