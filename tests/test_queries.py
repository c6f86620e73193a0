"""Test each built-in query against DuckDB, or against invariants if it has no exact result."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from strata.analytics import sql as analytics
from strata.bronze import sql as bronze
from strata.gold import sql as gold
from strata.models import sql as models
from strata.privacy import sql as privacy
from strata.privacy.discovery import PII_PATTERNS
from strata.quality import sql as quality
from strata.reports import REPORTS
from strata.silver import sql as silver
from strata.sources.dataset import load
from strata.upkeep import sql as upkeep
from tests.compare import (
    assert_matches_sql,
    assert_dataframes_equal,
    rows,
    run_duckdb_sql,
    values,
)

EXPECTED_SQL = {
    "distinct_sale_rows": bronze.DISTINCT_SALES,
    "sales_as_of": bronze.SALES_AS_OF_JULY,
    "apply_column_mapping": bronze.SALES_IN_ENGLISH,
    "null_cleanup": bronze.SALES_WITH_NULL_POLICY,
    "custom_discount_rule": bronze.DISCOUNTED_PRICES,
    "discounted_prices": bronze.BUILT_IN_DISCOUNTS,
    "csv_infer_types": bronze.INFERRED_TYPES,
    "schema_drift_report": bronze.SCHEMA_DRIFT,
    "json_orders_ingest": bronze.ORDERS,
    "json_relationalize_items": bronze.ORDER_ITEMS,
    "watermark_extract": bronze.EXTRACTED_INCREMENTS,
    "silver_transform": silver.SILVER_SALES,
    "silver_merge_corrections": silver.CORRECTED_SILVER_SALES,
    "silver_quarantine": silver.QUARANTINED_SALES,
    "quarantine_release": silver.SALES_AFTER_RELEASE,
    "lake_rebuild_with_edits": silver.EDITED_SILVER_SALES,
    "silver_customers_masked": silver.MASKED_CUSTOMERS,
    "silver_delete_requests": silver.SALES_AFTER_DELETIONS,
    "silver_time_travel": silver.MONTHS_BY_VERSION,
    "merge_change_report": silver.SALE_CHANGES,
    "gold_aggregate": gold.REVENUE_BY_REGION_CATEGORY_MONTH,
    "gold_channel_day": gold.SALES_BY_CHANNEL_AND_DAY,
    "gold_top_customers": gold.TOP_CUSTOMERS,
    "gold_customer_history": gold.CUSTOMER_VERSIONS,
    "gold_star_schema": gold.STAR_WITHOUT_KEYS,
    "gold_net_revenue": gold.NET_REVENUE,
    "gold_refresh_months": gold.CORRECTED_DASHBOARD,
    "gold_quality_gate": gold.GATE_OUTCOMES,
    "silver_gold_agreement": gold.LAYER_AGREEMENT,
    "trace_gold_to_files": gold.CELL_SOURCES,
    "quality_ruleset_report": quality.RULE_RESULTS,
    "quality_rules_per_load": quality.RULE_RESULTS_PER_LOAD,
    "column_profile": quality.SALES_PROFILE,
    "key_skew_report": quality.FREQUENT_KEY_VALUES,
    "referential_summary": quality.FOREIGN_KEY_COUNTS,
    "orphan_sales": quality.ORPHAN_SALES,
    "duplicate_sale_ids": quality.DUPLICATE_SALE_IDS,
    "customer_registry_reconcile": quality.RECONCILED_CUSTOMERS,
    "load_run_metrics": quality.LOAD_METRICS,
    "load_delay_profile": quality.ROWS_BY_LOAD_DELAY,
    "landing_arrival_check": quality.ARRIVALS_BY_DAY,
    "pii_discovery": privacy.PERSONAL_DATA_HITS,
    "pseudonymized_sales_export": privacy.PSEUDONYMIZED_SALES,
    "role_row_filter": privacy.SALES_BY_ROLE,
    "role_column_filter": privacy.REGISTRY_BY_ROLE,
    "customer_totals_of_day": analytics.CUSTOMER_TOTALS_OF_DAY,
    "customer_year_totals": analytics.CUSTOMER_YEAR_TOTALS,
    "customers_with_purchases": analytics.BUYING_CUSTOMERS,
    "skewed_customer_join": analytics.SALES_WITH_ADDRESS,
    "top_purchases_per_customer": analytics.TOP_PURCHASES,
    "first_last_purchase": analytics.FIRST_AND_LAST_PURCHASE,
    "purchase_gaps": analytics.PURCHASE_GAPS,
    "customer_running_total": analytics.RUNNING_TOTALS,
    "customer_identity_groups": analytics.IDENTITY_GROUPS,
    "product_sales_coverage": analytics.PRODUCT_COVERAGE,
    "brand_rank_by_month": analytics.BRAND_RANKS,
    "product_moving_average": analytics.TRAILING_PRODUCT_REVENUE,
    "region_category_of_month": analytics.JULY_BY_REGION_AND_CATEGORY,
    "value_band_mix": analytics.VALUE_BAND_MIX,
    "campaign_period_sales": analytics.CAMPAIGN_TOTALS,
    "large_sales_sorted_export": analytics.LARGE_SALES_IN_ORDER,
    "customer_segments": models.CUSTOMER_RFM_FEATURES,
    "repurchase_scores": models.PURCHASE_HISTORY,
    "region_revenue_forecast": models.REVENUE_FORECAST,
    "write_capped_files": upkeep.RAW_SALES_BY_MONTH,
}

# Columns that the reference SQL cannot reproduce. They are covered by their packages' tests.
UNCHECKED_COLUMNS = {
    "gold_star_schema": ("cliente_key", "produto_key"),
    "customer_segments": ("segment",),
    "repurchase_scores": ("score",),
    "write_capped_files": ("n_files", "max_file_rows"),
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, dataset, name):
    result = REPORTS[name](spark, dataset).drop(*UNCHECKED_COLUMNS.get(name, ()))
    assert_matches_sql(result, EXPECTED_SQL[name], dataset)


def test_queries_without_reference_sql_have_dedicated_tests():
    assert [
        name
        for name in REPORTS.keys() - EXPECTED_SQL
        if f"test_{name}" not in globals()
    ] == []


def test_bronze_preview(spark, dataset):
    source_df = load(spark, dataset, "vendas")
    preview_df = REPORTS["bronze_preview"](spark, dataset)
    assert values(preview_df, "n_rows") == [source_df.count()] * 5
    assert Counter(rows(preview_df.drop("n_rows"))) <= Counter(
        rows(source_df.select(preview_df.columns[:-1]))
    )


def test_dedup_any_per_sale(spark, dataset):
    source_df = load(spark, dataset, "vendas")
    deduped_df = REPORTS["dedup_any_per_sale"](spark, dataset)
    assert values(deduped_df, "id_venda") == sorted(set(values(source_df, "id_venda")))
    assert set(rows(deduped_df)) <= set(rows(source_df.select(deduped_df.columns)))


def test_sample_sales(spark, larger_data):
    source_df = load(spark, larger_data, "vendas")
    sample_df = REPORTS["sample_sales"](spark, larger_data)
    ids = sorted(set(values(source_df, "id_venda")))
    sampled_ids = set(values(sample_df, "id_venda"))
    for subset in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        assert (
            abs(len(sampled_ids.intersection(subset)) - len(subset) / 100)
            <= len(subset) ** 0.5 / 2
        )
    assert_dataframes_equal(
        sample_df,
        source_df.filter(col("id_venda").isin(sampled_ids)).select(sample_df.columns),
    )


def test_approx_key_cardinality(spark, dataset):
    reference_rows = run_duckdb_sql(quality.KEY_CARDINALITIES, dataset).to_pylist()
    exact = {row["column_name"]: row for row in reference_rows}
    estimates = rows(REPORTS["approx_key_cardinality"](spark, dataset))
    assert [name for name, *_ in estimates] == sorted(exact)
    for name, n_values, estimate in estimates:
        assert n_values == exact[name]["n_values"]
        assert estimate == pytest.approx(exact[name]["n_distinct"], rel=0.05)


def test_approx_monthly_customers(spark, dataset):
    months = run_duckdb_sql(analytics.MONTHLY_BUYERS, dataset).to_pylist()
    exact = sorted(tuple(month.values()) for month in months)
    estimates = rows(REPORTS["approx_monthly_customers"](spark, dataset))
    for actual, expected in zip(estimates, exact, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_return_reasons_redacted(spark, dataset):
    raw_reasons = dict(
        rows(load(spark, dataset, "devolucoes").select("id_devolucao", "motivo"))
    )
    redacted_rows = rows(
        REPORTS["return_reasons_redacted"](spark, dataset).drop("id_venda")
    )
    pii_regex = re.compile("|".join(PII_PATTERNS.values()))
    assert [key for key, _ in redacted_rows] == sorted(raw_reasons)
    for key, text in redacted_rows:
        assert not pii_regex.search(text or "")
        assert text == raw_reasons[key] or pii_regex.search(raw_reasons[key])
