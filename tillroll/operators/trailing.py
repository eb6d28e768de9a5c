"""Active customers and invoices over the last twelve months, from sketches that are kept.

A sketch counts distinct values approximately, and sketches combine without
their values.  Counting a value twice changes nothing, so repeated lines do no
harm and months may be summarised in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers: a standard error of about 0.8 percent.
SKETCH_SIZE = 14
MONTHS = 12


def _sketch(name: str) -> Column:
    # Hashes stand for the values because sketches skip empty texts.
    return F.hll_sketch_agg(F.when(F.col(name).isNotNull(), F.xxhash64(name)), F.lit(SKETCH_SIZE))


def month_sketches(lines: DataFrame, *origin: str) -> DataFrame:
    """Sketches of customers and invoices per ``origin`` columns, country and calendar month."""
    date = F.col("invoice_date")
    return (lines.where(date.isNotNull())
            .groupBy(*origin, "country", (F.year(date) * 12 + F.month(date) - 1).alias("month_index"))
            .agg(_sketch("customer_id").alias("customers"), _sketch("invoice").alias("invoices")))


def trailing_year(sketches: DataFrame) -> DataFrame:
    """Per country and month that occurs: estimates over the twelve months that end with it."""
    monthly = sketches.groupBy("country", "month_index").agg(
        *[F.hll_union_agg(c).alias(c) for c in ("customers", "invoices")])
    span = Window.partitionBy("country").orderBy("month_index").rangeBetween(1 - MONTHS, 0)
    return monthly.select(
        F.floor(F.col("month_index") / 12).cast("int").alias("year"),
        (F.col("month_index") % 12 + 1).cast("int").alias("month"), "country",
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(span)).cast("double").alias("customer_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("invoices").over(span)).cast("double").alias("invoice_estimate"))
