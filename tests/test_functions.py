"""Tests for column expressions."""

from datetime import datetime, timedelta, timezone
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from strata.functions.custom import per_batch, per_value
from strata.functions.masking import mask, salted_hash
from strata.functions.money import (
    apply_discount,
    line_total_cents,
    mean_amount,
    to_cents,
    value_band,
)
from strata.functions.parsing import csv_fields, parse
from strata.functions.times import timestamp_ntz_literal, seconds_between
from strata.privacy.discovery import redact
from strata.session import create_local_dataframe


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, data_type, cases):
        input_df = create_local_dataframe(
            spark, [(value,) for value in cases], f"x {data_type}"
        )
        results = input_df.select(expression(col("x"))).collect()
        assert [result for (result,) in results] == list(cases.values())

    return assert_cases


def test_cents_are_exact_and_null_on_overflow(check):
    cases = {
        0.07: 7,
        1.15: 115,
        -33.33: -3333,
        None: None,
        float("inf"): None,
        1e30: None,
    }
    check(to_cents, "double", cases)
    check(
        lambda price: line_total_cents(lit(2**30), price),
        "double",
        {0.05: 5 * 2**30, 1e15: None},
    )


def test_mean_amount_rounds_half_away_from_zero(check):
    check(
        lambda total: mean_amount(total, lit(2)),
        "bigint",
        {201: 1.01, -201: -1.01, 0: 0},
    )
    check(
        lambda count: mean_amount(lit(100), count),
        "bigint",
        {3: 0.33, 6: 0.17, 0: None},
    )


def test_value_bands_include_lower_bound(check):
    cases = {
        99.99: "baixo",
        100.0: "medio",
        999.99: "medio",
        1000.0: "alto",
        None: None,
    }
    check(value_band, "double", cases)
    check(lambda amount: value_band(amount, null_band="alto"), "double", {None: "alto"})


def test_parse_integer_rejects_malformed_and_out_of_range_values(check):
    invalid_inputs = ["1.0", "1e3", "2147483648", "١", "1 2", "\t1", "1\n", "", None]
    cases = {" +007 ": 7, "-2147483648": -(2**31), **dict.fromkeys(invalid_inputs)}
    check(lambda text: parse(text, IntegerType()), "string", cases)


def test_parse_double_accepts_decimal_comma_only_when_enabled(check):
    invalid_cases = dict.fromkeys(["NaN", "Infinity", "1.", ".5", "12d", "2.300,00"])
    parse_double = partial(parse, target=DoubleType())
    check(parse_double, "string", {"-1.5": -1.5, "1,5": None, **invalid_cases})
    check(
        partial(parse_double, decimal_comma=True),
        "string",
        {"1,5": 1.5, **invalid_cases},
    )


def test_parse_timestamp_rejects_invalid_and_incomplete_values(check):
    invalid_inputs = [
        "2026-02-30 00:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01",
        "2026-1-1 0:0:0",
    ]
    cases = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(invalid_inputs),
    }
    check(lambda text: parse(text, TimestampNTZType()), "string", cases)


def test_timestamps_ignore_session_time_zone(check):
    start = timestamp_ntz_literal(
        datetime(2026, 3, 7, 21, tzinfo=timezone(timedelta(hours=-3)))
    )
    cases = {datetime(2026, 3, 9): 86_400, datetime(2026, 3, 8, 0, 0, 0, 999_999): 0}
    check(lambda end: seconds_between(start, end), "timestamp_ntz", cases)


def test_csv_lines_split_outside_quotes(check):
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","c""d","",e': ["a,b", 'c"d', "", "e"],
        '5" disk,x': ['5" disk', "x"],
        '"' + 'a""' * 50_000 + '",z': ['a"' * 50_000, "z"],
    }
    check(csv_fields, "string", cases)


def test_mask_replaces_every_character(check):
    check(mask, "string", {"1.2-\n😀": "******", "": "", None: None})
    check(
        lambda text: mask(text, keep_last=2), "string", {"12345": "***45", None: None}
    )


def test_salted_hash_prepends_salt(check):
    sha256_of_abc = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    check(
        lambda value: salted_hash(value, salt="a"),
        "string",
        {"bc": sha256_of_abc, None: None},
    )


def test_redact_replaces_complete_pii_values_anywhere_in_text(check):
    # The numbers and addresses are synthetic.
    padding = "x" * 100_000
    cases = {
        "ligue\n(00) 00000-0001 ou joão.b+1@mail.example.org.": "ligue\n[phone] ou [email].",
        f"{padding} 100.000.000-01 cpf10000000001": f"{padding} [cpf] cpf[bare_number]",
        "pedido 100000000012 @ loja": "pedido 100000000012 @ loja",
        None: None,
    }
    check(redact, "string", cases)


@pytest.mark.parametrize("wrap", [per_value, per_batch])
def test_udf_wrappers_skip_nulls(check, wrap):
    check(
        lambda x: wrap(lambda price: price / 2, x),
        "double",
        {3.0: 1.5, None: None, 0.0: 0.0},
    )
    check(
        lambda x: wrap(lambda n: n + 1, x, "bigint"),
        "bigint",
        {2**60: 2**60 + 1, None: None},
    )


def test_udf_wrappers_match_native_expression(spark):
    price = when(col("id") > 0, col("id") / 7 - 3)
    udf_columns = per_value(lambda v: v * 0.9, price), per_batch(
        lambda v: v * 0.9, price
    )
    results = (
        spark.range(100).select(apply_discount(price, 0.9), *udf_columns).collect()
    )
    assert all(native == scalar == vectorized for native, scalar, vectorized in results)


def test_redact_handles_multiple_phone_formats(spark):
    # The phone numbers are synthetic.
    phones = [
        "+55 11 91234-5678",
        "(11) 3123-4567",
        "+55 (21) 98888 7777",
        "11 3123-4567",
    ]
    df = create_local_dataframe(
        spark, [(f"call {phone}.",) for phone in phones], "text string"
    )
    assert {text for (text,) in df.select(redact(df.text)).collect()} == {
        "call [phone]."
    }
    non_pii_text = "2026-07-21 10:00, 2025-2026"
    assert spark.range(1).select(redact(lit(non_pii_text))).first()[0] == non_pii_text
