"""Writers for result tables and JSON record exports.

Every job writes to a folder of its own run, so no run overwrites or deletes
files of another.  A "current dataset" is a set of tables published under a
new version folder plus a marker naming that version; readers take the
latest marker, so a new version replaces the old one as a whole.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_if_written


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def json_records(df: DataFrame, fields: dict[str, Column]) -> Column:
    """One JSON object per row with the given keys."""
    return F.to_json(F.struct(*[col.alias(key) for key, col in fields.items()]))


def write_json_lines(records: DataFrame, path: str, column: str = "record") -> None:
    """Write one JSON object per line (text files) into a new folder."""
    records.select(column).write.mode("errorifexists").text(path)


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str, name: str) -> str:
    return f"{root}/versions/{version}/{name}"


def commit_version(spark: SparkSession, root: str, version: str, names: list[str]) -> None:
    """Mark ``version`` current; written last, so a stopped run leaves the old version current."""
    (spark.createDataFrame([(version, ",".join(names))], "version string, tables string")
     .coalesce(1).write.mode("errorifexists").parquet(f"{root}/_current/marker={version}"))


def publish_dataset(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write ``tables`` as a new version of the dataset at ``root`` and mark it current."""
    version = new_version()
    paths = {}
    for name, df in tables.items():
        paths[name] = version_path(root, version, name)
        df.write.mode("errorifexists").parquet(paths[name])
    commit_version(spark, root, version, list(tables))
    return paths


def current_version(spark: SparkSession, root: str) -> str | None:
    markers = read_if_written(spark, f"{root}/_current")
    if markers is None:
        return None
    row = markers.agg(F.max("version")).first()
    return row[0] if row else None


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no dataset published at {root}")
    return spark.read.parquet(f"{root}/versions/{version}/{name}")
