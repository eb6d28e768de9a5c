"""Approximate dashboard aggregates for very large histories.

Distinct counts use HyperLogLog++ sketches that merge map-side, so no task
holds the distinct values of a group; quantiles use Spark's mergeable
Greenwald-Khanna summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

# Relative standard deviation of the HyperLogLog++ sketches (about 1%).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
SPEND_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct_invoices_by_country(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (clean.groupBy("country")
            .agg(F.approx_count_distinct("invoice", rsd).cast("double").alias("invoice_count_estimate")))


def approx_distinct_customers_by_month(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    ts = F.col("invoice_date")
    return (clean.where(ts.isNotNull())
            .groupBy(F.year(ts).alias("year"), F.month(ts.cast("date")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customer_estimate")))


def heavy_hitter_products(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of the lines, with their line counts.

    Counts per product combine map-side, so each task ships one partial count
    per product it saw; the counts are exact, which bounds the error at zero.
    """
    counts = cut_lineage(clean.groupBy("description").agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return (counts.where(F.col("_n") >= F.lit(min_share * total))
            .select("description", F.col("_n").cast("double").alias("line_count_estimate")))


def approx_spend_quantiles(features: DataFrame, percentiles=SPEND_PERCENTILES,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    spark = features.sparkSession
    values = features.agg(F.percentile_approx("total_purchase", list(percentiles), accuracy)).first()[0]
    rows = [(float(p), float(v) if v is not None else None)
            for p, v in zip(percentiles, values or [None] * len(percentiles))]
    return spark.createDataFrame(rows, "p double, value double")
