"""Identity resolution: link customer accounts that belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    regexp_extract,
    translate,
    trim,
    when,
)

from strata.functions.masking import extract_digits, salted_hash
from strata.operators.components import connected_components
from strata.operators.joins import lookup_join
from strata.storage.scratch import workspace


def _normalize_tax_or_phone_number(col_name: str) -> Column:
    """Strip non-digits. Returns an empty string if the result is not 11 digits or is all zeros."""
    return regexp_extract(extract_digits(col(col_name)), r"\A(?!0{11})[0-9]{11}\z", 0)


def _hash_identifiers(registry: DataFrame) -> DataFrame:
    """Hash each account's identifiers so they are never stored or shuffled in plaintext."""
    lowercased = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    email = when(col("email").contains("@"), lowercased)
    values = array(
        _normalize_tax_or_phone_number("cpf"),
        _normalize_tax_or_phone_number("telefone"),
        email,
    )
    exploded = registry.select("id_cliente", posexplode(values).alias("kind", "value"))
    return exploded.filter(col("value") != "").withColumn(
        "value", salted_hash(col("value"))
    )


def resolve_identities(registry: DataFrame) -> DataFrame:
    """Group accounts that share a tax number, phone or email, directly or transitively.

    Each account gets its group's minimum id and size. Accounts are linked only to the lowest-id
    account with the same identifier, so one shared by n accounts yields n edges rather than n^2.
    """
    with workspace(registry.sparkSession) as scratch:
        identifiers = scratch.materialize(_hash_identifiers(registry))
        shared_identifiers = (
            identifiers.groupBy("kind", "value")
            .agg(F.min("id_cliente").alias("b"), count("*").alias("accounts"))
            .filter("accounts > 1")
        )
        edges = lookup_join(identifiers, shared_identifiers, ["kind", "value"], "inner")
        components = connected_components(
            edges.select(col("id_cliente").alias("a"), "b")
        )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked = lookup_join(components, groups, "component").withColumnRenamed(
        "node", "id_cliente"
    )
    return (
        registry.select("id_cliente")
        .join(linked, "id_cliente", "left")
        .select(
            "id_cliente",
            coalesce("group_id", "id_cliente").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
