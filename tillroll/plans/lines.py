"""Jobs over a dataset folder of raw invoice lines: cleaning, quality, trends, features.

Each job takes a session and the folder holding ``invoice_lines.parquet``
and returns its result table.  Jobs that the data team keeps as tables write
them under the shared work folder (see ``tillroll.session.work_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, clean as cleaning, customers, trends
from tillroll.session import fit_shuffles, kept_folder, new_run_folder, work_root
from tillroll.schema import REQUIRED_LINE_COLUMNS, require_columns
from tillroll.sources.sinks import commit_version, new_version, publish_dataset, read_current, version_path, write_table
from tillroll.sources.tables import read_invoice_lines


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_invoice_lines(spark, data_dir)
    fit_shuffles(spark, lines.count())
    return lines


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(raw_lines(spark, data_dir))


def uncoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines without country codes, which cost a scan of their own."""
    return cleaning.clean_lines_uncoded(raw_lines(spark, data_dir))


def passing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that pass the value rules, repeats not yet removed, with parsed dates.

    Exact repeats share every value, so distinct counts over them equal those
    over clean lines; reading only these skips the repeat-removal shuffle.
    """
    raw = raw_lines(spark, data_dir)
    require_columns(raw, REQUIRED_LINE_COLUMNS, "invoice lines")
    return cleaning.parse_dates(raw.where(cleaning.passes_rules()))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines and write the clean lines table."""
    return write_table(cleaned(spark, data_dir), new_run_folder(spark, "clean_lines"))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dropped line with its source columns and reason; return (row_order, reason)."""
    dropped = cleaning.quarantine_lines(raw_lines(spark, data_dir))
    table = write_table(dropped, new_run_folder(spark, "quarantine_lines"))
    return table.select("row_order", "reason")


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rejection_summary(raw_lines(spark, data_dir))


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.date_parse_failures(raw_lines(spark, data_dir))


def duplicate_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_line_groups(raw_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.late_lines(raw_lines(spark, data_dir))


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.country_dictionary(cleaned(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six customer features and write the customer features table."""
    features = customers.customer_features(cleaned(spark, data_dir))
    return write_table(features, new_run_folder(spark, "customer_features"))


def publish_clean_lines(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Clean ``raw`` and publish clean lines and customer features as the current dataset.

    The required columns are checked before any work.  Both tables go into a
    new version folder; marking it current replaces the earlier dataset as a
    whole, and a run that stops part-way leaves the earlier one in place.
    """
    require_columns(raw, REQUIRED_LINE_COLUMNS, "invoice lines")
    root, version = f"{work_root(spark)}/dataset", new_version()
    written = write_table(cleaning.clean_lines(raw), version_path(root, version, "clean_lines"))
    write_table(customers.customer_features(written), version_path(root, version, "customer_features"))
    commit_version(spark, root, version, ["clean_lines", "customer_features"])
    return written


def preprocess_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the current dataset by the clean lines of the export; return its row counts."""
    publish_clean_lines(spark, raw_lines(spark, data_dir))
    root = f"{work_root(spark)}/dataset"
    current = {name: read_current(spark, root, name).count()
               for name in ("clean_lines", "customer_features")}
    return spark.createDataFrame(list(current.items()), "table string, row_count bigint")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer and month with its running total."""
    return customers.lifetime_value(uncoded(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_countries(passing_lines(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product names that recommendations can draw on."""
    return trends.product_catalog(uncoded(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_products(uncoded(spark, data_dir))


def lines_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.lines_by_weekday(uncoded(spark, data_dir))


def lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.lines_by_month(uncoded(spark, data_dir))


def lines_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.lines_by_hour(uncoded(spark, data_dir))


def weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekday_hour_counts(uncoded(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_products_by_country(uncoded(spark, data_dir))


def monthly_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_sales_by_country(uncoded(spark, data_dir))


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five trend charts from one pass, published together as the current charts of this folder."""
    paths = publish_dataset(spark, kept_folder(spark, "trend_report", data_dir), trends.trend_tables(uncoded(spark, data_dir)))
    return trends.trend_report_rows({chart: spark.read.parquet(path) for chart, path in paths.items()})


def current_trend_chart(spark: SparkSession, data_dir: str, chart: str) -> DataFrame:
    """One chart's table (country, product, day, month or hour) as ``trend_report`` last published it."""
    return read_current(spark, kept_folder(spark, "trend_report", data_dir), chart)


def approx_distinct_invoices_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_invoices_by_country(passing_lines(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(passing_lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_products(uncoded(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_spend_quantiles(customers.customer_features(cleaned(spark, data_dir)))
