"""Tests for role-based access control and PII protection in outputs. All PII here is synthetic."""

import pytest
from pyspark.sql.functions import col

from strata.errors import MissingInput
from strata.model import CUSTOMERS
from strata.privacy.access import apply_column_level_security, apply_row_level_security
from strata.privacy.export import pseudonymize_sales
from strata.session import create_local_dataframe
from strata.silver.customers import masked_customers
from strata.sources.dataset import SCHEMAS
from tests.builders import make_bronze_df, make_customer, make_sale
from tests.compare import rows, values


@pytest.fixture
def registry(spark):
    customers = [
        (1, "Sul", "100.000.000-01", "a@example.org"),
        (2, "Norte", "10000000001", None),
    ]
    return create_local_dataframe(
        spark, customers, "id_cliente bigint, regiao string, cpf string, email string"
    )


@pytest.fixture
def grants(spark):
    grant_rows = [
        ("analyst", "*", "publico"),
        ("analyst", "*", "publico"),
        ("analyst", "Sul", "pii"),
        ("auditor", "Norte", "pii"),
        ("nobody", "norte", "publico"),
    ]
    return create_local_dataframe(spark, grant_rows, SCHEMAS["permissoes"])


def test_row_level_security_deduplicates_overlapping_grants_and_denies_by_default(
    registry, grants
):
    visible_df = apply_row_level_security(registry, grants, col("regiao")).select(
        "papel", "id_cliente"
    )
    assert rows(visible_df) == [("analyst", 1), ("analyst", 2), ("auditor", 2)]
    assert (
        apply_row_level_security(registry, grants.limit(0), col("regiao")).count() == 0
    )


def test_column_level_security_requires_grant_for_tag_and_region(registry, grants):
    tags = {"id_cliente": "publico", "cpf": "pii"}
    visible_df = apply_column_level_security(
        registry, grants, col("regiao"), tags, row_tag="publico"
    )
    assert rows(visible_df) == [("analyst", 1, "100.000.000-01"), ("analyst", 2, None)]


def test_masked_customers_contain_no_plaintext_pii(spark, registry):
    bronze = make_bronze_df(spark, [make_customer(1, "Ana", None)], CUSTOMERS)
    (row,) = masked_customers(bronze, registry).collect()
    assert (row.regiao, row.cpf, len(row.email_hash)) == ("NAO_INFORMADO", "*" * 14, 64)
    assert "example" not in str(row)


def test_tokens_ignore_punctuation_and_depend_on_the_salt(spark, registry):
    sales = make_bronze_df(spark, [make_sale(1), make_sale(2, id_cliente=2)])
    tokens_a, tokens_b = (
        set(values(pseudonymize_sales(sales, registry, salt), "cpf_token"))
        for salt in "ab"
    )
    assert len(tokens_a) == len(tokens_b) == 1 and tokens_a != tokens_b
    with pytest.raises(MissingInput, match="salt"):
        pseudonymize_sales(sales, registry, "")
