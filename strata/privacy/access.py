"""Role-based row-level and column-level security.

A grant is a row of ``papel`` (role), ``regiao`` (a region, or ``*`` for all) and
``sensibilidade`` (the sensitivity tag of the columns accessible in that region). Access is denied
by default. To get results for a single role, pass only its grants.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    collect_set,
    explode,
    lit,
    when,
)

from strata.functions.columns import is_true
from strata.operators.joins import lookup_join
from strata.storage.scratch import materialize

ALL_REGIONS = "*"


def _resolve_grant_scopes(grants_df: DataFrame) -> DataFrame:
    """Return the effective tags for each role and granted region.

    A role's wildcard row lists its explicitly granted regions as exclusions, so a data row matches
    each role at most once and no deduplication is needed after the join.
    """
    is_wildcard = col("regiao") == ALL_REGIONS
    per_role_df = grants_df.groupBy("papel").agg(
        collect_set(when(is_wildcard, col("sensibilidade"))).alias("general_tags"),
        collect_set(when(~is_wildcard, col("regiao"))).alias("named"),
    )
    per_region_df = grants_df.groupBy("papel", "regiao").agg(
        collect_set("sensibilidade").alias("tags")
    )
    return per_region_df.join(per_role_df, "papel").select(
        "papel",
        col("regiao").alias("_scope"),
        array_union("tags", "general_tags").alias("_tags"),
        when(is_wildcard, col("named")).alias("_except"),
    )


def _join_role_grants(df: DataFrame, grants_df: DataFrame, region: Column) -> DataFrame:
    """Return each row once per role with access to its region, with the granted ``_tags``."""
    region_scope = when(region != ALL_REGIONS, region)
    candidates_df = df.withColumn(
        "_scope", explode(array(region_scope, lit(ALL_REGIONS)))
    )
    matched_df = lookup_join(
        candidates_df, materialize(_resolve_grant_scopes(grants_df)), "_scope", "inner"
    )
    return matched_df.filter(~is_true(array_contains("_except", region)))


def apply_row_level_security(
    df: DataFrame, grants_df: DataFrame, region: Column
) -> DataFrame:
    """Return the rows each role can access, with the role as the first column."""
    return _join_role_grants(df, grants_df, region).select("papel", *df.columns)


def apply_column_level_security(
    df: DataFrame,
    grants_df: DataFrame,
    region: Column,
    column_tags: Mapping[str, str],
    row_tag: str,
) -> DataFrame:
    """Return the rows where each role is granted ``row_tag``, with unauthorized columns nulled.

    ``column_tags`` maps columns to sensitivity tags; untagged columns are dropped. Tags are not
    hierarchical: granting one never implies another.
    """

    def is_granted(tag: str) -> Column:
        return array_contains("_tags", tag)

    masked_columns = [
        when(is_granted(tag), col(name)).alias(name)
        for name, tag in column_tags.items()
    ]
    return (
        _join_role_grants(df, grants_df, region)
        .filter(is_granted(row_tag))
        .select("papel", *masked_columns)
    )
