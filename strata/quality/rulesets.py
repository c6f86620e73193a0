"""Parse data quality rules from a text file and record their results for each load.

A file contains ``Rules = [ ... ]`` with comma-separated rules and optional ``#`` comments::

    ColumnValues "column" >= 1      every value satisfies the comparison
    ColumnLength "column" == 11     every value's length in code points satisfies the comparison
    Completeness "column" > 0.99    the fraction of non-null values satisfies the comparison
    IsUnique "column"               there are no null or duplicate values
"""

import logging
import re
from collections.abc import Mapping, Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit, when

from strata.errors import LakeError, MissingInput, require_parameters
from strata.functions.columns import quoted
from strata.operators.changes import union_by_name
from strata.plans.metrics import MetricsObserver
from strata.quality.rules import Rule, evaluate_rules, not_null, unique
from strata.session import create_local_dataframe
from strata.storage.files import Location
from strata.storage.table import Table

log = logging.getLogger(__name__)

_COMMENT = re.compile(r'("[^"\n]*")|#.*')
_RULESET = re.compile(r"\s*Rules\s*=\s*\[(.*?),?\s*\]\s*", re.DOTALL)
_RULE_SEPARATOR = re.compile(r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
_RULE = re.compile(
    r'\s*(\w+)\s+"([^"]+)"\s*((?:[<>=]=?|!=)\s*-?[0-9]+(?:\.[0-9]+)?)?\s*'
)

_LOAD_TS_COLUMN = "ingestao_ts"
_RULE_RESULT_SCHEMA = (
    "tabela string, ingestao_ts timestamp_ntz, rule_number int, column_name string, "
    "checked bigint, failed bigint, passed boolean"
)


class RuleParseError(LakeError):
    """Raised when a rules file cannot be parsed."""


def read_rules(spark: SparkSession, path: str) -> list[Rule]:
    file = Location(spark, path)
    if not file.exists():
        raise MissingInput(f"the rules file {file} does not exist")
    return parse_rules(file.read_text())


def load_retail_rules() -> list[Rule]:
    """Load the retail ruleset bundled with the package."""
    return parse_rules(
        files(__package__).joinpath("retail.rules").read_text(encoding="utf-8")
    )


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in declaration order, using each rule's source text as its name."""
    if not (ruleset_match := _RULESET.fullmatch(_COMMENT.sub(r"\1", text))):
        raise RuleParseError("a rules file must have the form Rules = [ rule, ... ]")
    rules = []
    for number, rule_text in enumerate(
        _RULE_SEPARATOR.split(ruleset_match[1]), start=1
    ):
        name = " ".join(rule_text.split())
        rule_match = _RULE.fullmatch(rule_text)
        match rule_match and rule_match.groups():
            case "ColumnValues", column, str(comparison):
                rules.append(
                    Rule(name, f"{quoted(column)} {comparison}", column=column)
                )
            case "ColumnLength", column, str(comparison):
                rules.append(
                    Rule(name, f"length({quoted(column)}) {comparison}", column=column)
                )
            case "Completeness", column, str(comparison):
                rules.append(not_null(name, column, share=comparison))
            case "IsUnique", column, None:
                rules.append(unique(name, column))
            case _:
                raise RuleParseError(
                    f"rule {number} is malformed or of an unknown kind: {name!r}"
                )
    return rules


def get_applicable_rules(
    rules: Sequence[Rule], df: DataFrame, table_name: str
) -> dict[int, Rule]:
    """Return rules keyed by one-based number, skipping those whose column is not in ``df``."""
    rules_by_number = dict(enumerate(rules, start=1))
    for number, rule in list(rules_by_number.items()):
        if rule.column and rule.column not in df.columns:
            log.info(
                "%s: skipped rule %d, %s",
                table_name,
                number,
                rules_by_number.pop(number).name,
            )
    return rules_by_number


def record_load_results(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule], history: Table
) -> Table:
    """Write one result per table, load and rule, overwriting earlier results for these tables.

    A load is all rows with the same ``ingestao_ts``, or the whole table if it has no such column.
    Rule failures are logged and do not fail the job.
    """
    require_parameters(tables=tables, rules=rules)
    result_dfs = [create_local_dataframe(history.spark, [], _RULE_RESULT_SCHEMA)]
    for name, df in tables.items():
        if applicable_rules := get_applicable_rules(rules, df, name):
            if _LOAD_TS_COLUMN not in df.columns:
                df = df.withColumn(_LOAD_TS_COLUMN, lit(None).cast("timestamp_ntz"))
            result_dfs.append(
                _evaluate_rules_per_load(df, applicable_rules).withColumn(
                    "tabela", lit(name)
                )
            )
    failure_message = when(
        ~col("passed"), concat_ws(" fails rule ", "tabela", "rule_number")
    )
    observer = MetricsObserver(
        union_by_name(result_dfs), failures=collect_set(failure_message)
    )
    history.write(
        observer.frame,
        "replace_partitions",
        ["tabela"],
        partitions=[(n,) for n in tables],
    )
    for message in sorted(observer.get("failures", [])):
        log.warning("quality alert: a load of %s", message)
    return history


def _evaluate_rules_per_load(df: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    rule_index = col("position")
    return evaluate_rules(
        df, list(rules.values()), per=[_LOAD_TS_COLUMN], position="position"
    ).select(
        _LOAD_TS_COLUMN,
        lit(list(rules))[rule_index].alias("rule_number"),
        lit([rule.column for rule in rules.values()])[rule_index].alias("column_name"),
        "checked",
        "failed",
        "passed",
    )
