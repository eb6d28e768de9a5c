"""Sales-trend tables over clean invoice lines.

Country ranking counts distinct invoices; product, weekday, month and hour
tables count lines.  Rankings break ties by key so results are total orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_sum
from tillroll.functions.dates import weekday_index
from tillroll.schema import WEEKDAYS
from tillroll.session import cut_lineage


def _ranked_top(grouped: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``grouped`` in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a top-k per task followed by a merge of the
    per-task tops; the rank is numbered over those ``n`` rows only.
    """
    top = grouped.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_countries(clean: DataFrame, n: int = 10) -> DataFrame:
    counts = (clean.groupBy("country")
              .agg(F.countDistinct("invoice").alias("invoice_count")))
    ranked = _ranked_top(counts, [F.desc("invoice_count"), F.asc("country")], n)
    return ranked.select("rank", "country", "invoice_count")


def product_catalog(clean: DataFrame) -> DataFrame:
    """Every distinct product name, compared exactly."""
    return clean.select("description").distinct()


def top_products(clean: DataFrame, n: int = 20) -> DataFrame:
    counts = clean.groupBy("description").agg(F.count(F.lit(1)).alias("line_count"))
    ranked = _ranked_top(counts, [F.desc("line_count"), F.asc("description")], n)
    return ranked.select("rank", "description", "line_count")


def _dated(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("invoice_date").isNotNull())


def weekday_table(spark) -> DataFrame:
    return spark.createDataFrame(list(enumerate(WEEKDAYS)), "day_index int, day_of_week string")


def lines_by_weekday(clean: DataFrame) -> DataFrame:
    counts = (_dated(clean).groupBy(weekday_index(F.col("invoice_date")).alias("day_index"))
              .agg(F.count(F.lit(1)).alias("line_count")))
    return (weekday_table(clean.sparkSession).join(counts, "day_index", "left")
            .select(F.col("day_index").cast("int"), "day_of_week",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
            .orderBy("day_index"))


def lines_by_month(clean: DataFrame) -> DataFrame:
    return (_dated(clean).groupBy(F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def lines_by_hour(clean: DataFrame) -> DataFrame:
    return (_dated(clean).groupBy(F.col("hour").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def weekday_hour_counts(clean: DataFrame) -> DataFrame:
    return (_dated(clean)
            .groupBy(weekday_index(F.col("invoice_date")).cast("int").alias("day_index"),
                     F.col("hour").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.countDistinct("invoice").alias("invoice_count"),
                 money_sum("line_total").alias("revenue")))


def top_products_by_country(clean: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products of every country; the window limit runs per country partition."""
    counts = (clean.groupBy("country", "description")
              .agg(F.count(F.lit(1)).alias("line_count")))
    w = Window.partitionBy("country").orderBy(F.desc("line_count"), F.asc("description"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("country", "rank", "description", "line_count"))


def monthly_sales_by_country(clean: DataFrame) -> DataFrame:
    ts = F.col("invoice_date")
    return (_dated(clean)
            .groupBy(F.year(ts).alias("year"), F.month(ts.cast("date")).alias("month"), "country")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.countDistinct("invoice").alias("invoice_count"),
                 F.countDistinct("customer_id").alias("customer_count"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 money_sum("line_total").alias("revenue")))


# Grouping sets of the one-pass trend report: (country, invoice) feeds the
# distinct-invoice count per country; the others are the line-count charts.
_TREND_SETS = {
    "country": ["country", "invoice"],
    "product": ["description"],
    "day": ["day_index"],
    "month": ["month"],
    "hour": ["hour"],
}


def trend_tables(clean: DataFrame, top_country_n: int = 10, top_product_n: int = 20) -> dict[str, DataFrame]:
    """The five trend charts from one scan of ``clean``.

    A single grouping-sets aggregation (map-side combined) computes every
    chart's counts; the result, far smaller than the lines, is materialised
    once and each chart reads its own slice of it.
    """
    keyed = clean.select("country", "invoice", "description",
                         weekday_index(F.col("invoice_date")).alias("day_index"),
                         F.col("month").cast("int").alias("month"),
                         F.col("hour").cast("int").alias("hour"))
    cols = ["country", "invoice", "description", "day_index", "month", "hour"]
    sets = list(_TREND_SETS.values())
    grouped = cut_lineage(keyed.groupingSets([[F.col(c) for c in s] for s in sets], *cols).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")))
    gids = {}
    for chart, keys in _TREND_SETS.items():
        gids[chart] = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)

    def part(chart: str) -> DataFrame:
        return grouped.where(F.col("gid") == gids[chart])

    country = part("country").groupBy("country").agg(F.count("invoice").alias("invoice_count"))
    country = _ranked_top(country, [F.desc("invoice_count"), F.asc("country")], top_country_n)
    product = _ranked_top(part("product").select("description", F.col("n").alias("line_count")),
                          [F.desc("line_count"), F.asc("description")], top_product_n)
    day_counts = part("day").where(F.col("day_index").isNotNull()).select("day_index", "n")
    day = (weekday_table(clean.sparkSession).join(day_counts, "day_index", "left")
           .select("day_index", "day_of_week", F.coalesce("n", F.lit(0)).alias("line_count")))
    month = part("month").where(F.col("month").isNotNull()).select("month", F.col("n").alias("line_count"))
    hour = part("hour").where(F.col("hour").isNotNull()).select("hour", F.col("n").alias("line_count"))
    return {
        "country": country.select("rank", "country", "invoice_count"),
        "product": product.select("rank", "description", "line_count"),
        "day": day,
        "month": month,
        "hour": hour,
    }


def trend_report_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The five charts as one long table ``(chart, position, label, value)``."""
    def rows(chart, position, label, value):
        return tables[chart].select(F.lit(chart).alias("chart"), position.cast("int").alias("position"),
                                    label.cast("string").alias("label"), value.cast("bigint").alias("value"))
    return (rows("country", F.col("rank"), F.col("country"), F.col("invoice_count"))
            .unionByName(rows("product", F.col("rank"), F.col("description"), F.col("line_count")))
            .unionByName(rows("day", F.col("day_index") + 1, F.col("day_of_week"), F.col("line_count")))
            .unionByName(rows("month", F.col("month"), F.col("month"), F.col("line_count")))
            .unionByName(rows("hour", F.col("hour"), F.col("hour"), F.col("line_count"))))


def _over_clean(body: str) -> str:
    from tillroll.operators.clean import CLEAN_LINES_SQL
    return f"WITH clean AS ({CLEAN_LINES_SQL})\n{body}"


# Reference SQL (DuckDB) of the trend tables over a view ``invoice_lines``.
TOP_COUNTRIES_SQL = _over_clean("""
SELECT CAST(row_number() OVER (ORDER BY invoice_count DESC, country) AS INTEGER) AS rank, country, invoice_count
FROM (SELECT country, count(DISTINCT invoice) AS invoice_count FROM clean GROUP BY country)
ORDER BY rank LIMIT 10
""")

TOP_PRODUCTS_SQL = _over_clean("""
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, description) AS INTEGER) AS rank, description, line_count
FROM (SELECT description, count(*) AS line_count FROM clean GROUP BY description)
ORDER BY rank LIMIT 20
""")

LINES_BY_WEEKDAY_SQL = _over_clean("""
SELECT d.day_index, d.day_of_week, coalesce(c.n, 0) AS line_count
FROM (SELECT CAST(i AS INTEGER) AS day_index,
             ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][i + 1] AS day_of_week
      FROM range(7) t(i)) d
LEFT JOIN (SELECT CAST((dayofweek(invoice_date) + 6) % 7 AS INTEGER) AS day_index, count(*) AS n
           FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1) c USING (day_index)
""")

LINES_BY_MONTH_SQL = _over_clean("""
SELECT month, count(*) AS line_count FROM clean WHERE invoice_date IS NOT NULL GROUP BY month
""")

LINES_BY_HOUR_SQL = _over_clean("""
SELECT hour, count(*) AS line_count FROM clean WHERE invoice_date IS NOT NULL GROUP BY hour
""")

WEEKDAY_HOUR_COUNTS_SQL = _over_clean("""
SELECT CAST((dayofweek(invoice_date) + 6) % 7 AS INTEGER) AS day_index, hour,
       count(*) AS line_count, count(DISTINCT invoice) AS invoice_count, CAST(sum(CAST(line_total AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2
""")

TOP_PRODUCTS_BY_COUNTRY_SQL = _over_clean("""
SELECT country, rank, description, line_count FROM (
  SELECT country, description, line_count,
         CAST(row_number() OVER (PARTITION BY country ORDER BY line_count DESC, description) AS INTEGER) AS rank
  FROM (SELECT country, description, count(*) AS line_count FROM clean GROUP BY 1, 2))
WHERE rank <= 20
""")

MONTHLY_SALES_BY_COUNTRY_SQL = _over_clean("""
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month, country,
       count(*) AS line_count, count(DISTINCT invoice) AS invoice_count,
       count(DISTINCT customer_id) AS customer_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(line_total AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2, 3
""")

TREND_REPORT_SQL = _over_clean("""
, days AS (
  SELECT CAST(i AS INTEGER) AS day_index,
         ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][i + 1] AS day_of_week
  FROM range(7) t(i))
SELECT 'country' AS chart, CAST(rank AS INTEGER) AS position, country AS label, invoice_count AS value FROM (
  SELECT row_number() OVER (ORDER BY invoice_count DESC, country) AS rank, country, invoice_count
  FROM (SELECT country, count(DISTINCT invoice) AS invoice_count FROM clean GROUP BY country)) WHERE rank <= 10
UNION ALL
SELECT 'product', CAST(rank AS INTEGER), description, line_count FROM (
  SELECT row_number() OVER (ORDER BY line_count DESC, description) AS rank, description, line_count
  FROM (SELECT description, count(*) AS line_count FROM clean GROUP BY description)) WHERE rank <= 20
UNION ALL
SELECT 'day', d.day_index + 1, d.day_of_week, coalesce(c.n, 0)
FROM days d LEFT JOIN (SELECT CAST((dayofweek(invoice_date) + 6) % 7 AS INTEGER) AS day_index, count(*) AS n
                       FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1) c USING (day_index)
UNION ALL
SELECT 'month', month, CAST(month AS VARCHAR), count(*) FROM clean WHERE invoice_date IS NOT NULL GROUP BY month
UNION ALL
SELECT 'hour', hour, CAST(hour AS VARCHAR), count(*) FROM clean WHERE invoice_date IS NOT NULL GROUP BY hour
""")
