"""Distributed ranking helpers.

Spark has no global row number that scales: a window without a partition
key moves every row into one task.  These helpers rank in two levels instead:
rows are split into ordered buckets by a monotone key, each bucket is ranked
on its own, and the small table of bucket sizes supplies the offsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

# A dictionary of at most this size is broadcast to every task instead of
# shuffling the table it is joined to.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialise ``df``; mark it for broadcast only when its values take at most ``max_bytes``.

    Beyond the limit the join falls back to a shuffle join, where adaptive
    execution splits skewed partitions.
    """
    materialised = cut_lineage(df)
    widths = [F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) for name in df.columns]
    # Each row also takes 16 bytes per column for its fixed part.
    row = reduce(Column.__add__, widths, F.lit(16 * len(widths)))
    if (materialised.agg(F.sum(row.cast("bigint"))).first()[0] or 0) <= max_bytes:
        return F.broadcast(materialised)
    return materialised


def ordered_positions(df: DataFrame, order_cols: list[Column], bucket: Column,
                      out: str = "position") -> DataFrame:
    """Add the 0-based position of each row in the total order ``order_cols``.

    ``bucket`` must be monotone in that order (a prefix of the first sort key);
    each bucket is ranked in its own task and offset by the sizes of the
    buckets before it.  The order must be total, or ties get arbitrary positions.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy("_bucket").orderBy(*order_cols)
    ranked = with_bucket.withColumn("_local", F.row_number().over(in_bucket) - 1)
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_offset", "_local"))


def code_point_codes(values: DataFrame, column: str, out: str = "code",
                     prefix_chars: int = 2) -> DataFrame:
    """0-based position of each distinct text of ``column`` in code-point order."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = ordered_positions(distinct, [F.col(column)], F.substring(column, 1, prefix_chars), out)
    return ranked.select(column, F.col(out).cast("int").alias(out))
