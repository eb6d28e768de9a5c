"""Per-customer behaviour features from clean invoice lines.

All six features come from one aggregation keyed by customer; every
aggregate combines map-side, so a customer holding a large share of the
lines is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import MONEY, money_sum
from tillroll.functions.dates import weekday_code_of_name
from tillroll.schema import ORDER_COL

FEATURE_COLUMNS = ("customer_id", "total_purchase", "invoice_count", "country_code",
                   "most_active_hour", "most_active_day", "month_count")
HIGH_VALUE_SPEND = 500.0


def _first_line_key(df: DataFrame, order_col: str):
    """Order of "first line": file position, then date, invoice and stock code on ties."""
    keys = [c for c in (order_col, "invoice_date", "invoice", "stock_code") if c in df.columns]
    return F.struct(*keys)


def customer_aggregates(clean: DataFrame, first_of: str, order_col: str = ORDER_COL) -> DataFrame:
    """The six features; ``first_of`` names the column taken from each customer's first line."""
    first_key = _first_line_key(clean, order_col)
    grouped = (clean.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(money_sum("line_total").alias("total_purchase"),
                    F.countDistinct("invoice").alias("invoice_count"),
                    F.min_by(first_of, first_key).alias(first_of),
                    F.mode("hour", True).alias("_hour"),
                    F.mode("day_of_week", True).alias("_day"),
                    F.size(F.collect_set("month")).alias("_months")))
    return grouped.select(
        "customer_id", "total_purchase", "invoice_count", first_of,
        F.coalesce("_hour", F.lit(0)).cast("int").alias("most_active_hour"),
        F.coalesce(weekday_code_of_name(F.col("_day")), F.lit(0)).cast("int").alias("most_active_day"),
        F.col("_months").cast("bigint").alias("month_count"))


def customer_features(clean: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """One row per customer: spend, invoices, first country code, busiest hour and weekday, active months."""
    return customer_aggregates(clean, "country_code", order_col).select(*FEATURE_COLUMNS)


def lifetime_value(clean: DataFrame, threshold: float = HIGH_VALUE_SPEND) -> DataFrame:
    """Spend per customer, year and month, its running total, and whether that exceeds ``threshold``.

    Months without dated lines have no row.  The running total adds up months,
    not lines, so a customer with very many lines stays cheap.
    """
    monthly = (clean.where("customer_id is not null and invoice_date is not null")
               .groupBy("customer_id", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
               .agg(F.sum(F.col("line_total").cast(MONEY)).alias("spend")))
    so_far = Window.partitionBy("customer_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("spend").over(so_far).cast("double")
    return (monthly.withColumn("cumulative_spend", total)
            .select("customer_id", "year", "month", F.col("spend").cast("double").alias("spend"), "cumulative_spend",
                    (F.col("cumulative_spend") > threshold).cast("int").alias("high_value")))


def spend_before_and_after(clean: DataFrame, cutoff: str, threshold: float = HIGH_VALUE_SPEND) -> DataFrame:
    """What was known of each customer before ``cutoff``, labelled by what it spent from then on.

    Only lines before the cut-off count for ``total_purchase`` and
    ``invoice_count``; customers without any are left out.  ``label`` is 1 when
    later spend exceeds ``threshold``.
    """
    early = F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz")
    return (clean.where("customer_id is not null and invoice_date is not null").withColumn("early", early)
            .groupBy("customer_id")
            .agg(money_sum(F.when(F.col("early"), F.col("line_total"))).alias("total_purchase"),
                 F.countDistinct(F.when(F.col("early"), F.col("invoice"))).alias("invoice_count"),
                 money_sum(F.when(~F.col("early"), F.col("line_total"))).alias("later"),
                 F.max("early").alias("known"))
            .where("known")
            .select("customer_id", "total_purchase", "invoice_count",
                    F.when(F.col("later") > threshold, 1).otherwise(0).alias("label")))


def _features_sql(first_col: str) -> str:
    from tillroll.operators.clean import CLEAN_LINES_SQL
    return f"""
WITH clean AS ({CLEAN_LINES_SQL}),
hours AS (
    SELECT customer_id, hour, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, hour) AS r
    FROM clean WHERE hour IS NOT NULL GROUP BY customer_id, hour
),
days AS (
    SELECT customer_id, day_of_week,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, day_of_week) AS r
    FROM clean WHERE day_of_week IS NOT NULL GROUP BY customer_id, day_of_week
),
base AS (
    SELECT customer_id, CAST(sum(CAST(line_total AS DECIMAL(38,6))) AS DOUBLE) AS total_purchase, count(DISTINCT invoice) AS invoice_count,
           arg_min({first_col}, row_order) AS {first_col}, count(DISTINCT month) AS month_count
    FROM clean GROUP BY customer_id
)
SELECT b.customer_id, b.total_purchase, b.invoice_count, b.{first_col},
       CAST(coalesce(h.hour, 0) AS INTEGER) AS most_active_hour,
       CAST(coalesce(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'],
                                   d.day_of_week) - 1, 0) AS INTEGER) AS most_active_day,
       b.month_count
FROM base b
LEFT JOIN hours h ON h.customer_id = b.customer_id AND h.r = 1
LEFT JOIN days d ON d.customer_id = b.customer_id AND d.r = 1
"""


# Reference SQL (DuckDB) of the customer features over a view ``invoice_lines``.
CUSTOMER_FEATURES_SQL = _features_sql("country_code")
# The same with the first line's country text (the streaming form of the features).
CUSTOMER_FEATURES_FIRST_COUNTRY_SQL = _features_sql("country").replace(
    "b.country,", "b.country AS first_country,")


def _lifetime_value_sql() -> str:
    from tillroll.operators.clean import CLEAN_LINES_SQL
    return f"""
WITH clean AS ({CLEAN_LINES_SQL}),
monthly AS (
    SELECT customer_id, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
           sum(CAST(line_total AS DECIMAL(38,6))) AS spend
    FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2, 3
),
running AS (
    SELECT *, sum(spend) OVER (PARTITION BY customer_id ORDER BY year, month) AS total FROM monthly
)
SELECT customer_id, year, month, CAST(spend AS DOUBLE) AS spend, CAST(total AS DOUBLE) AS cumulative_spend,
       CAST(total > 500 AS INTEGER) AS high_value
FROM running
"""


# Reference SQL (DuckDB) of the running customer spend over a view ``invoice_lines``.
LIFETIME_VALUE_SQL = _lifetime_value_sql()
