"""Declarative data quality rules, evaluated in a single pass, and a quality gate that uses them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from strata.errors import LakeError, require_parameters
from strata.functions.columns import any_of, is_true, quoted
from strata.operators.joins import lookup_join

log = logging.getLogger(__name__)

FAILURE_MODES = ("block", "alert")


@dataclass(frozen=True)
class Rule:
    """A data quality rule. A row fails if the SQL ``condition`` evaluates to false or null.

    If ``unique`` is set, all rows with duplicate values in those columns also fail. The rule
    passes if no row fails, or if the fraction of passing rows satisfies the ``share`` threshold,
    such as ``> 0.99``. ``column`` is the validated column for single-column rules.
    """

    name: str
    condition: str
    unique: tuple[str, ...] = ()
    share: str | None = None
    column: str | None = None


def not_null(name: str, column: str, share: str | None = None) -> Rule:
    """Require a non-null value in every row, or in a fraction of rows that satisfies ``share``."""
    return Rule(name, f"{quoted(column)} IS NOT NULL", share=share, column=column)


def unique(name: str, *columns: str) -> Rule:
    """Require the columns to be non-null and to form a unique key."""
    condition = " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    return Rule(
        name,
        condition,
        unique=columns,
        column=columns[0] if len(columns) == 1 else None,
    )


def has_length(name: str, column: str, length: int, digits_only: bool = False) -> Rule:
    """Require exactly ``length`` characters, ignoring non-digits if ``digits_only`` is set."""
    value_sql = (
        f"regexp_replace({quoted(column)}, '[^0-9]', '')"
        if digits_only
        else quoted(column)
    )
    return Rule(name, f"length({value_sql}) = {length}", column=column)


# Rules for sales tables and for the tax IDs (CPF) in the customer registry.
SALES_RULES = (
    Rule("id_min", "id_venda >= 1"),
    Rule("price_positive", "valor_unit > 0"),
    unique("id_unique", "id_venda"),
    not_null("date_complete", "data_venda", share="> 0.99"),
)
REGISTRY_RULES = (
    has_length("cpf_length", "cpf", 11),
    has_length("cpf_digits", "cpf", 11, digits_only=True),
)


def _count_failures(
    df: DataFrame, rules: Sequence[Rule], per: Sequence[str] = ()
) -> DataFrame:
    """Return ``checked``, ``failed_<i>`` for each rule, and ``failed_any``, grouped by ``per``.

    Pre-aggregating by the first unique key detects its duplicates without a join. Each additional
    unique key requires a join against its duplicate values.
    """
    require_parameters(rules=rules)
    first_key, *other_keys = dict.fromkeys(r.unique for r in rules if r.unique) or [()]
    # Wrap the grouping columns in a struct to make the join on them null-safe.
    flagged_df = keyed_df = df.withColumn("_group", struct(*per, lit(0)))
    duplicate_flags = {}
    for index, key in enumerate(other_keys):
        duplicate_flags[key] = col(f"_repeats_{index}").isNotNull()
        join_keys = ["_group", *key]
        counts = keyed_df.groupBy(*join_keys).agg(count("*").alias(f"_repeats_{index}"))
        flagged_df = lookup_join(
            flagged_df,
            counts.filter(f"_repeats_{index} > 1"),
            join_keys,
            skew_from=keyed_df,
        )

    failure_flags = {
        f"failed_{i}": ~is_true(expr(rule.condition))
        | duplicate_flags.get(rule.unique, lit(False))
        for i, rule in enumerate(rules)
    }
    failure_flags["failed_any"] = any_of(failure_flags.values())
    counts = flagged_df.groupBy(*dict.fromkeys([*per, *first_key])).agg(
        count("*").alias("checked"),
        *[count_if(c).alias(name) for name, c in failure_flags.items()],
    )
    if not first_key:
        return counts
    key_metrics = [
        "failed_any",
        *[f"failed_{i}" for i, r in enumerate(rules) if r.unique == first_key],
    ]
    row_count = col("checked")
    counts = counts.withColumns(
        {n: when(row_count > 1, row_count).otherwise(col(n)) for n in key_metrics}
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ["checked", *failure_flags]
    ]
    return counts.groupBy(*per).agg(*totals)


def _build_rule_results(rules: Sequence[Rule]) -> Column:
    checked, results = col("checked"), []
    for index, rule in enumerate(rules):
        failed = col(f"failed_{index}")
        ratio = coalesce(try_divide(checked - failed, checked), lit(1.0))
        passed = failed == 0
        if rule.share:
            # Multiply instead of dividing to keep the comparison exact.
            passed = expr(
                f"checked = 0 OR checked - failed_{index} {rule.share} * checked"
            )
        results.append(
            struct(
                lit(rule.name).alias("rule"),
                checked,
                failed.alias("failed"),
                ratio.alias("ratio"),
                passed.alias("passed"),
            )
        )
    return array(*results)


def evaluate_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    per: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Return each rule's ``checked`` and ``failed`` counts, pass ``ratio`` and ``passed`` flag.

    If ``per`` is set, each group is evaluated independently. ``position`` names an optional output
    column holding the rule's zero-based index in ``rules``.
    """
    exploded = posexplode(_build_rule_results(rules)).alias(
        position or "_position", "_verdict"
    )
    results_df = _count_failures(df, rules, per).select(*per, exploded)
    return results_df.select("*", "_verdict.*").drop("_position", "_verdict")


@dataclass(frozen=True)
class QualityGateResult:
    """``outcome`` is passed, alerted or blocked. ``n_failed`` counts rows that fail any rule."""

    outcome: str
    n_checked: int
    n_failed: int
    failed_rules: tuple[str, ...]

    def __str__(self) -> str:
        rules = ", ".join(self.failed_rules) or "none"
        return f"{self.n_failed} of {self.n_checked} rows break a rule; failed rules: {rules}"


class QualityGateError(LakeError):
    """Raised when rules fail in a blocking quality gate."""

    def __init__(self, result: QualityGateResult):
        super().__init__(str(result))
        self.result = result


def run_quality_gate(
    df: DataFrame, rules: Sequence[Rule], on_fail: str = "block"
) -> QualityGateResult:
    """Validate ``df``. On failure, raise ``QualityGateError`` (block) or log a warning (alert)."""
    if on_fail not in FAILURE_MODES:
        raise ValueError(f"on_fail must be one of {FAILURE_MODES}, not {on_fail!r}")
    counts = _count_failures(df, rules)
    checked, failed, rule_results = counts.select(
        "checked", "failed_any", _build_rule_results(rules)
    ).first()
    failed_rules = tuple(row.rule for row in rule_results if not row.passed)
    if not failed_rules:
        return QualityGateResult("passed", checked, failed, ())
    if on_fail == "block":
        raise QualityGateError(
            QualityGateResult("blocked", checked, failed, failed_rules)
        )
    result = QualityGateResult("alerted", checked, failed, failed_rules)
    log.warning("quality alert: %s", result)
    return result
