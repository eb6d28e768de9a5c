"""Readers for a dataset folder holding the exported tables as Parquet.

A dataset folder holds ``invoice_lines.parquet`` (one row per raw invoice
line), ``recommend_requests.parquet`` (products a shopper holds) and
``workbooks.parquet`` (spreadsheet exports as bytes).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# What Spark reports for a folder that is missing or holds no finished file.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet.

    Any other failure is raised: taking it for an empty table would lose state.
    """
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recommend_requests")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbooks")
