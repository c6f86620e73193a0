"""Helpers for building expressions over multiple columns."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    nullif,
    transform,
    when,
)


def quoted(name: str) -> str:
    """Quote an identifier so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that the result and its negation cover every row."""
    return coalesce(condition, lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none match."""
    names = [when(condition, lit(name)) for name, condition in conditions.items()]
    return nullif(concat_ws(",", *names), lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row, however often ``func`` refers to it, even inside lambdas."""
    return transform(array(value), func)[0]
