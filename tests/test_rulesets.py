"""Tests for ruleset parsing, per-load result history and releasing quarantined rows."""

import pytest

from strata.quality.quarantine import quarantine_sales, release_corrected_sales
from strata.quality.rulesets import RuleParseError, record_load_results, parse_rules
from strata.storage.table import Table
from tests.builders import make_bronze_df, load_timestamp, make_sale
from tests.compare import read_by_path, rows, values


@pytest.mark.parametrize(
    "text",
    [
        'IsUnique "a"',
        "Rules = []",
        'Rules = [IsPrime "a"]',
        'Rules = [ColumnValues "a"]',
        'Rules = [IsUnique "a" > 1]',
        'Rules = [ColumnValues "a" > 1 OR true]',
        'Rules = [IsUnique "a" IsUnique "b"]',
    ],
)
def test_parse_rules_rejects_malformed_input(text):
    with pytest.raises(RuleParseError):
        parse_rules(text)


def test_parse_rules_handles_comments_and_special_characters_in_column_names():
    rules = parse_rules(
        'Rules = [ # "x"\n IsUnique "a, #b", Completeness "c" >= 0.5, ]'
    )
    assert [(rule.column, rule.share) for rule in rules] == [
        ("a, #b", None),
        ("c", ">= 0.5"),
    ]


def test_record_load_results_evaluates_per_load_and_is_idempotent(spark, table):
    sales = [
        make_sale(1),
        make_sale(2, canal=None),
        make_sale(1, loaded=2),
        make_sale(1, loaded=2, id_cliente=2),
    ]
    rules = parse_rules(
        """Rules = [IsUnique "id_venda", IsUnique "absent", IsUnique "id_cliente",
                    Completeness "canal" > 0.5, ColumnLength "canal" <= 4]"""
    )
    for _ in range(2):
        record_load_results({"vendas": make_bronze_df(spark, sales)}, rules, table)
    results = rows(
        read_by_path(table).select("ingestao_ts", "rule_number", "failed", "passed")
    )
    assert results == [
        *[
            (load_timestamp(1), *r)
            for r in [(1, 0, True), (3, 2, False), (4, 1, False), (5, 1, False)]
        ],
        *[
            (load_timestamp(2), *r)
            for r in [(1, 2, False), (3, 0, True), (4, 0, True), (5, 0, True)]
        ],
    ]


def test_retrying_interrupted_release_does_not_lose_or_duplicate_sales(
    spark, table, monkeypatch
):
    valid_table = Table.scratch(spark)
    invalid_sales = [
        make_sale(sale_id, loaded=2, id_cliente=None) for sale_id in (2, 3, 4)
    ]
    quarantine_sales(
        make_bronze_df(spark, [make_sale(1), *invalid_sales]), valid_table, table
    )
    corrections = [
        make_sale(1, 3, quantidade=0),
        make_sale(2, 2),
        make_sale(3, 1),
        make_sale(4, 3),
        make_sale(4, 4, quantidade=0),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "replace_files", lambda *_: 1 / 0)
        release_corrected_sales(valid_table, table, make_bronze_df(spark, corrections))
    for _ in range(2):
        release_corrected_sales(valid_table, table, make_bronze_df(spark, corrections))
        assert values(read_by_path(valid_table), "id_venda") == [1, 2]
        quarantined_rows = rows(read_by_path(table).select("id_venda", "reasons"))
        assert quarantined_rows == [(3, "customer_missing"), (4, "total_not_positive")]
