"""What customers do after their first purchase: monthly cohorts and follow-up products."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import MONEY
from tillroll.operators.clean import CLEAN_LINES_SQL
from tillroll.session import cut_lineage


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers and revenue of each month's new customers, in every month in which any of them bought.

    Lines shrink to one row per customer and month before anything is grouped by cohort.
    """
    month = F.trunc(F.col("invoice_date").cast("date"), "month")
    monthly = (clean.where(F.col("invoice_date").isNotNull()).groupBy("customer_id", month.alias("month"))
               .agg(F.sum(F.col("line_total").cast(MONEY)).alias("revenue")))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
               .groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("revenue").cast("double").alias("revenue")))
    # Every customer of a cohort buys in its first month, so that month has the cohort's size.
    size = F.max("customer_count").over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", "customer_count",
                          (F.col("customer_count") / size).alias("share"), "revenue")


def next_purchase_rules(clean: DataFrame, min_support: float = 0.015, min_confidence: float = 0.5,
                        min_lift: float = 1.5) -> DataFrame:
    """Pairs of products where customers buy ``next_product`` at a later time than ``product``.

    A customer counts for a pair when the last purchase of the second product
    is later than the first purchase of the first, so each customer needs two
    dates per product.  Only products with enough buyers to reach the support
    are paired: at most (mean products per customer / min_support) of them.
    """
    spans = cut_lineage(clean.where(F.col("invoice_date").isNotNull())
                        .groupBy("customer_id", F.col("description").alias("product"))
                        .agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")))
    customers = spans.agg(F.countDistinct("customer_id")).first()[0]

    def share(value: float):
        return F.lit(Decimal(str(value)))
    enough = share(min_support) * F.lit(customers)
    buyers = cut_lineage(spans.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
                         .where(F.col("buyers") >= enough))
    common = spans.join(buyers.select("product"), "product", "left_semi")
    later = common.select("customer_id", F.col("product").alias("next_product"), F.col("last").alias("next_last"))
    pairs = (common.join(later, "customer_id")
             .where((F.col("product") != F.col("next_product")) & (F.col("next_last") > F.col("first")))
             .groupBy("product", "next_product").agg(F.count(F.lit(1)).alias("customer_count"))
             .where(F.col("customer_count") >= enough))
    rules = (pairs.join(buyers, "product")
             .join(buyers.select(F.col("product").alias("next_product"), F.col("buyers").alias("next_buyers")),
                   "next_product"))
    count, total = F.col("customer_count"), F.lit(customers)
    return (rules.where((count > share(min_confidence) * F.col("buyers"))
                        & (count * total > share(min_lift) * F.col("buyers") * F.col("next_buyers")))
            .select("product", "next_product", "customer_count", (count / total).alias("support"),
                    (count / F.col("buyers")).alias("confidence"),
                    (count / F.col("buyers") / (F.col("next_buyers") / total)).alias("lift")))


# Reference SQL (DuckDB) of both tables over a view ``invoice_lines``.
COHORT_RETENTION_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
dated AS (SELECT *, date_trunc('month', invoice_date) AS m FROM clean WHERE invoice_date IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS cohort FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT customer_id) / any_value(size) AS share,
       CAST(sum(CAST(line_total AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM dated JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, m
"""

NEXT_PURCHASE_RULES_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
dated AS (SELECT DISTINCT customer_id, description AS p, invoice_date AS d FROM clean WHERE invoice_date IS NOT NULL),
total AS (SELECT count(DISTINCT customer_id) AS n FROM dated),
buyers AS (SELECT p, count(DISTINCT customer_id) AS b FROM dated GROUP BY p),
pairs AS (SELECT x.p AS a, y.p AS b, count(DISTINCT x.customer_id) AS c
          FROM dated x JOIN dated y ON x.customer_id = y.customer_id AND x.p <> y.p AND y.d > x.d GROUP BY ALL)
SELECT a AS product, pairs.b AS next_product, c AS customer_count, c / n AS support, c / ba.b AS confidence,
       c / ba.b / (bb.b / n) AS lift
FROM pairs JOIN buyers ba ON ba.p = a JOIN buyers bb ON bb.p = pairs.b, total
WHERE c >= 0.015 * n AND c > 0.5 * ba.b AND c * n > 1.5 * ba.b * bb.b
"""
