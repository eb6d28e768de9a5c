"""Jobs over long histories of invoice lines: cohorts, follow-up products and trailing years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import returning, trailing
from tillroll.operators.clean import parse_dates, passes_rules
from tillroll.plans.lines import raw_lines, uncoded
from tillroll.schema import REQUIRED_LINE_COLUMNS, require_columns
from tillroll.session import cut_lineage, kept_folder
from tillroll.streaming.commits import CommitLog

FILE = ["source_file", "source_changed"]


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers come back, and what they spend."""
    return returning.cohort_retention(uncoded(spark, data_dir))


def next_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product customers come back for after buying another."""
    return returning.next_purchase_rules(uncoded(spark, data_dir))


def summarise_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month sketches of all files of invoice lines; only files new or changed since the last run are read.

    Sketches are kept per file, so a file that was replaced or removed no
    longer counts, and late lines join the month they belong to.
    """
    raw = raw_lines(spark, data_dir)
    require_columns(raw, REQUIRED_LINE_COLUMNS, "invoice lines")
    raw = raw.withColumns({"source_file": F.col("_metadata.file_path"),
                           "source_changed": F.col("_metadata.file_modification_time")})
    log = CommitLog(kept_folder(spark, "month_sketches", data_dir))
    files, known = cut_lineage(raw.select(*FILE).distinct()), log.all_rows(spark, "files")
    new = files if known is None else cut_lineage(files.join(known, FILE, "left_anti"))
    if known is None or not new.isEmpty():
        if known is not None:
            raw = raw.where(F.col("_metadata.file_path").isin([r[0] for r in new.select("source_file").collect()]))
        commits = log.commits(spark)
        batch = log.begin(spark, 0 if commits is None else commits.count())
        lines = parse_dates(raw.where(passes_rules()))
        log.write(trailing.month_sketches(lines, *FILE), "sketches", batch)
        log.write(new, "files", batch)
        log.commit(spark, batch)
    return log.all_rows(spark, "sketches").join(files, FILE, "left_semi")


def trailing_year_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and invoices per country over the twelve months up to each month."""
    return trailing.trailing_year(summarise_new_files(spark, data_dir))
