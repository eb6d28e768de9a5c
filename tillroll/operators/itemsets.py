"""Counting of itemsets, level by level.

A set can only be frequent if all its subsets are, so each level joins pairs
of frequent sets that differ in their last item. The baskets are kept as
blocks: one row of bits per frequent item, one bit per basket. Every block
counts the candidates of a level on its own, and only counts leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import broadcast_if_small
from tillroll.session import cut_lineage, new_run_folder
from tillroll.sources.sinks import write_table

# Baskets that a block holds, and groups of sets that meet them there at a time.
BLOCK_BASKETS = 100_000
SLICE_GROUPS = 20_000


def frequent_items(table: DataFrame, least: int) -> dict[str, int]:
    """Items in at least ``least`` baskets, by name, with their counts.

    There are at most as many as the mean basket size times the number of
    baskets divided by ``least``, however many baskets there are.
    """
    counts = (table.select(F.explode("items").alias("item")).where("item is not null").groupBy("item").count()
              .where(F.col("count") >= least))
    return dict(sorted((r["item"], r["count"]) for r in counts.collect()))


def basket_bits(table: DataFrame, names: list[str]) -> DataFrame:
    """Blocks of baskets, as a row of bits for each item of ``names`` in turn."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts, held = pa.array(names, pa.string()), [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"bits": pa.array([np.concatenate(parts, axis=1).tobytes()], pa.binary())})

        for batch in batches:
            items = batch.column("items")
            codes = pc.index_in(pc.list_flatten(items).cast(pa.string()), value_set=known)
            baskets, found = pc.list_parent_indices(items).to_numpy(), codes.is_valid().to_numpy(zero_copy_only=False)
            # Whole words of 64 baskets, so that sets are counted word by word.
            bits = np.zeros((len(names), -(-len(batch) // 64) * 64), bool)
            bits[codes.drop_null().to_numpy(), baskets[found]] = True
            parts.append(np.packbits(bits, axis=1))
            held += len(batch)
            if held >= BLOCK_BASKETS:
                yield block()
                parts, held = [], 0
        if parts:
            yield block()

    return cut_lineage(table.where(F.size("items") > 0).select("items").mapInArrow(pack, "bits binary"))


def _counts_together(blocks: DataFrame, groups: DataFrame, size: int, n_items: int) -> DataFrame:
    """How many baskets hold each set of ``size`` items: the ``prefix`` of a group and two of its ``last`` items."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bits, groups in zip(batch.column("bits"), batch.column("groups")):
                rows = np.frombuffer(bits.as_buffer(), np.uint64).reshape(n_items, -1)
                sets, freqs = [], []
                for group in groups.as_py():
                    prefix, last = group["prefix"], np.array(group["last"], np.int32)
                    own = rows[last]
                    if prefix:
                        own &= np.bitwise_and.reduce(rows[prefix], axis=0)
                    for i in range(len(last) - 1):
                        freq = np.bitwise_count(own[i + 1:] & own[i]).sum(axis=1, dtype=np.int64)
                        later = last[i + 1:][freq > 0]
                        sets.append(np.column_stack([np.tile(np.array([*prefix, last[i]], np.int32), (len(later), 1)), later]))
                        freqs.append(freq[freq > 0])
                flat = np.concatenate(sets).astype(np.int32).ravel()
                yield pa.RecordBatch.from_pydict({
                    "items": pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, size, dtype=np.int32), flat),
                    "freq": np.concatenate(freqs)})

    slices = max(1, -(-groups.count() // SLICE_GROUPS))
    sliced = (groups.groupBy(F.pmod(F.xxhash64("prefix"), F.lit(slices)).alias("slice"))
              .agg(F.collect_list(F.struct("prefix", "last")).alias("groups")).select("groups"))
    return (blocks.crossJoin(broadcast_if_small(sliced)).mapInArrow(count, "items array<int>, freq long")
            .groupBy("items").agg(F.sum("freq").alias("freq")))


def count_holding_any(table: DataFrame, names: list[str], sets: DataFrame) -> DataFrame:
    """How many baskets of ``table`` hold at least one item of each set: the ``items`` of ``sets`` and ``freq``.

    ``names`` lists all items that occur.
    """
    place = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bits, wanted in zip(batch.column("bits"), batch.column("sets")):
                rows = np.frombuffer(bits.as_buffer(), np.uint64).reshape(len(names), -1)
                held = [np.bitwise_count(np.bitwise_or.reduce(rows[[place[item] for item in items]], axis=0)).sum(dtype=np.int64)
                        for items in wanted.as_py()]
                yield pa.RecordBatch.from_pydict({"items": wanted.values, "freq": pa.array(held, pa.int64())})

    sets = cut_lineage(sets)
    slices = max(1, -(-sets.count() // SLICE_GROUPS))
    sliced = (sets.groupBy(F.pmod(F.xxhash64("items"), F.lit(slices)).alias("slice"))
              .agg(F.collect_list("items").alias("sets")).select("sets"))
    return (basket_bits(table, names).crossJoin(broadcast_if_small(sliced))
            .mapInArrow(count, "items array<string>, freq long").groupBy("items").agg(F.sum("freq").alias("freq")))


def count_itemsets(table: DataFrame, least: int) -> DataFrame:
    """Every set of items that at least ``least`` baskets hold: sorted ``items`` and ``freq``."""
    spark = table.sparkSession
    counts = frequent_items(table, least)
    names = list(counts)
    if not names:
        return spark.createDataFrame([], "items array<string>, freq bigint")
    blocks, folder = basket_bits(table, names), new_run_folder(spark, "frequent_itemsets")
    singles = spark.createDataFrame([([i], n) for i, n in enumerate(counts.values())], "items array<int>, freq long")
    found = [write_table(singles, f"{folder}/1")]
    while not found[-1].isEmpty():
        size = len(found)
        groups = cut_lineage(found[-1].groupBy(F.slice("items", 1, size - 1).alias("prefix"))
                             .agg(F.sort_array(F.collect_list(F.element_at("items", -1))).alias("last"))
                             .where(F.size("last") > 1))
        larger = _counts_together(blocks, groups, size + 1, len(names)).where(F.col("freq") >= least)
        found.append(write_table(larger, f"{folder}/{size + 1}"))
    known = F.array(*[F.lit(name) for name in names])
    return reduce(DataFrame.union, found).select(F.transform("items", lambda i: F.get(known, i)).alias("items"), "freq")
