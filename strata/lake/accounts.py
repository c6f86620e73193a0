"""Row count reconciliation for a lake's Bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, coalesce, count_if, lit, when

from strata.functions.bitmaps import bit_mask, word_index
from strata.lake.chain import Lake
from strata.model import ENTITIES, SALES, Entity
from strata.operators.changes import union_labelled


def reconcile_row_counts(lake: Lake, held_before: DataFrame | None = None) -> DataFrame:
    """Break down each table's Bronze row count into keyless, invalid, passed and superseded rows.

    ``n_entered`` and ``n_released`` compare the quarantine with ``held_before``, a prior snapshot.
    """
    bronze = lake.bronze_rows()
    quarantined = lake.quarantine().read()
    quarantine_snapshots = {
        "held": quarantined,
        "before": quarantined if held_before is None else held_before,
    }

    def count_rows(entity: Entity) -> DataFrame:
        keyed_sources = {
            "keyed": bronze.of(entity),
            **(quarantine_snapshots if entity is SALES else {}),
        }
        keys_by_kind = {
            kind: df.select(entity.key) for kind, df in keyed_sources.items()
        }
        combined = union_labelled(
            {**keys_by_kind, "keyless": lake.keyless(entity).read().select()}, "kind"
        )
        kind_filters = {
            kind: combined.kind == kind
            for kind in ("keyed", "keyless", "held", "before")
        }
        key_mask = coalesce(bit_mask(entity.key), lit(1))
        kind_masks = {
            kind: when(is_kind, key_mask).otherwise(0)
            for kind, is_kind in kind_filters.items()
        }
        bitmaps = combined.groupBy(word_index(entity.key)).agg(
            *[count_if(kind_filters[kind]).alias(kind) for kind in kind_filters],
            *[bit_or(kind_masks[kind]).alias(f"{kind}_ids") for kind in kind_filters],
        )
        count_exprs = {
            "n_bronze": "sum(keyed + keyless)",
            "n_keyless": "sum(keyless)",
            "n_invalid": "sum(held)",
            "n_passed": "sum(bit_count(keyed_ids & ~held_ids))",
            "n_superseded": "sum(keyed - bit_count(keyed_ids))",
            "n_entered": "sum(bit_count(held_ids & ~before_ids))",
            "n_released": "sum(bit_count(before_ids & ~held_ids))",
        }
        return bitmaps.selectExpr(
            *[f"coalesce({sql}, 0) AS {name}" for name, sql in count_exprs.items()]
        )

    return union_labelled(
        {entity.name: count_rows(entity) for entity in ENTITIES}, "tabela"
    )
