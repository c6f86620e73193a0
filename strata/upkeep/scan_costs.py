"""Compare the scan cost of the same query across four combinations of layer and layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from strata.functions.money import to_amount, to_cents
from strata.model import SALES
from strata.operators.changes import union_by_name
from strata.operators.joins import bloom_prefilter
from strata.plans.scans import scan_size
from strata.silver.sales import get_valid_sales


def compare_revenue_scan_costs(
    raw: DataFrame, silver: DataFrame, gold: DataFrame, year: int, month: int
) -> DataFrame:
    """Compute a month's revenue from raw sales, Silver with and without partition pruning, and Gold.

    Each row reports the files and bytes scanned by one approach, and the revenue, which is the
    same for all. A file is counted once even if it is read multiple times.
    """
    time_filter = (F.year("data_venda") == year) & (F.month("data_venda") == month)
    partition_filter = (col("ano") == year) & (col("mes") == month)
    amounts_by_source = {
        "raw": get_valid_sales(raw).filter(time_filter).select("valor_total"),
        "silver_full_scan": silver.filter(col("is_valid") & time_filter).select(
            "valor_total"
        ),
        "silver_pruned": silver.filter(col("is_valid") & partition_filter).select(
            "valor_total"
        ),
        "gold_pruned": gold.filter(partition_filter).select("receita"),
    }
    scan_sizes = {source: scan_size(df) for source, df in amounts_by_source.items()}
    # Only sales with a version in the month can contribute, so filter the rest before the shuffle.
    candidate_versions = bloom_prefilter(
        raw, raw.filter(time_filter), SALES.key, fine=True
    )
    amounts_by_source["raw"] = (
        get_valid_sales(candidate_versions).filter(time_filter).select("valor_total")
    )
    return union_by_name(
        df.agg(
            lit(source).alias("source"),
            lit(scan_sizes[source].files).cast("bigint").alias("n_files"),
            lit(scan_sizes[source].bytes).cast("bigint").alias("n_bytes"),
            lit(scan_sizes[source].bytes / max(scan_sizes["raw"].bytes, 1)).alias(
                "share_of_raw_bytes"
            ),
            to_amount(F.sum(to_cents(df[0]))).alias("receita"),
        )
        for source, df in amounts_by_source.items()
    )
