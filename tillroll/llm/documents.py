"""Reading document tables and applying per-text functions to them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import read_table


# Whole texts that a Python worker holds at a time.
BATCH_ROWS = 1000


def lean_workers(spark: SparkSession) -> None:
    """Keep Python workers few and small, so that they fit beside the JVM. Holds for the session.

    Workers get few whole texts at a time; a smaller number that has been set
    already stays. Short tracebacks are off, as Spark would start a second set
    of workers for functions with them beside that for tables made of local rows.
    """
    spark.conf.set("spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled", False)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return read_table(spark, data_dir, "documents")


def text_struct(make: Callable[[], Callable[[str | None], tuple]], schema: str) -> Callable[[Column], Column]:
    """A column function that maps each whole text to a struct of ``schema``.

    ``make`` runs once per task and returns the function for one text, so
    that a task can keep a vocabulary or a cache between Arrow batches.
    """
    fields = [part.split()[0] for part in schema.split(",")]

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        one = make()
        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=fields)

    apply.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(apply, schema)


def whole_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a sorted partition so that no value of ``key`` is cut.

    Holds one batch and the rows of one key value at a time.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[key].iloc[-1]
        cut = int(batch[key].searchsorted(last, side="left"))
        if cut or (held and held[-1][key].iloc[-1] != last):
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)
