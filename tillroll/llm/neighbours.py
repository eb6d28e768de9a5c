"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates keep as much of
their geometry as possible. The codes are split into substrings, each with an
index of its own. Codes within ``radius`` bits of a query agree with it in at
least one substring up to ``radius // substrings`` bits, so probing those
entries finds them all; the vectors themselves then decide the order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

NEIGHBOURS = 20
CODE_BITS = 64
SUBSTRING_BITS = 8
ROTATION_ROUNDS = 40
# Vectors from which the rotation is learned and queries on which the radius is set, as expected numbers.
TRAIN_VECTORS = 10_000
TUNE_QUERIES = 200
# Share of the tuning queries' true neighbours that the radius must reach.
TARGET_RECALL = 0.97
INDEX_BLOCK = 8_192
QUERY_BLOCK = 4_096


@dataclass(frozen=True)
class BinaryCodes:
    """A learned rotation whose signs are the code of a vector.

    Vectors are scaled by the largest norm and get one more coordinate that
    makes them all equally long; queries get zero there. The angle then orders
    vectors as the inner product does.
    """

    largest_norm: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def learn(cls, vectors: np.ndarray, largest_norm: float) -> BinaryCodes:
        """Principal axes, then a rotation that brings them close to their signs."""
        lifted = lift(vectors / largest_norm)
        centre = lifted.mean(axis=0)
        _, _, axes = np.linalg.svd(lifted - centre, full_matrices=False)
        axes = axes[:CODE_BITS].T
        flat = (lifted - centre) @ axes
        turn, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(axes.shape[1],) * 2))
        for _ in range(ROTATION_ROUNDS):
            left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        return cls(largest_norm, centre, axes @ turn)

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as rows of bytes."""
        if queries:
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            lifted = np.column_stack([unit, np.zeros(len(unit))])
        else:
            lifted = lift(vectors / self.largest_norm)
        return np.packbits((lifted - self.centre) @ self.rotation > 0, axis=1)


def lift(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1)))])


class MultiIndex:
    """One index per substring of 8 bits over the codes of a block."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.begin = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The places of all codes within ``radius`` bits of ``code``."""
        values, reach = np.arange(256, dtype=np.uint8), radius // len(code)
        found = np.zeros(len(self.codes), bool)
        for part, order, begin in zip(code, self.order, self.begin):
            for value in np.flatnonzero(np.bitwise_count(values ^ part) <= reach):
                found[order[begin[value]:begin[value + 1]]] = True
        places = np.flatnonzero(found)
        return places[np.bitwise_count(self.codes[places] ^ code).sum(axis=1) <= radius]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= limit)
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (as doubles) of rows that can take part."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .where(F.exists("embedding", lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; a query never finds its own
    id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` in
    double precision; ties go to the smaller ``vec_id``. Rows with a null id,
    a null, zero or non-finite vector, or another dimension than most take no
    part. Of a repeated ``vec_id`` every row can be found, but only the one with
    the smallest vector asks.

    Rows and queries are dealt into blocks, and each pair of blocks meets in
    one task. The radius is the smallest that reaches ``TARGET_RECALL`` of the
    true neighbours of some queries, which are compared with every vector.
    Queries far from most vectors may have fewer than ``k`` codes within it;
    they search again with a radius of all bits, which leaves nothing out.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    rows = usable(vectors)
    sizes = (rows.groupBy(F.size("embedding").alias("d"))
             .agg(F.count("*").alias("n"), F.max(F.expr("aggregate(embedding, 0D, (a, x) -> a + x * x)")).alias("norm"))
             .orderBy(F.desc("n"), "d").first())
    if sizes is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("embedding") == sizes["d"])
    asked = usable(queries).where(F.size("embedding") == sizes["d"]).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    draw = F.pmod(F.xxhash64("vec_id", F.lit("codes")), F.lit(1 << 20)) / (1 << 20)
    sample = rows.where(draw <= TRAIN_VECTORS / sizes["n"]).select("embedding").collect()
    n_queries = asked.count()
    if not n_queries:
        return spark.createDataFrame([], result)
    codes = BinaryCodes.learn(np.array([r[0] for r in sample or rows.limit(2).select("embedding").collect()]),
                              max(sizes["norm"] ** 0.5, 1e-300))
    tune = asked.where(draw <= TUNE_QUERIES / n_queries).collect() or asked.limit(TUNE_QUERIES).collect()
    radius = search_radius(rows, codes, np.array([r["vec_id"] for r in tune]), np.array([r["embedding"] for r in tune]), k)

    found = cut_lineage(search_blocks(rows, sizes["n"], asked, n_queries, codes, radius, k))
    few = found.where(F.size("found") < k).select(F.col("query_id").alias("vec_id"))
    n_few = few.count()
    if n_few and radius < CODE_BITS:
        again = search_blocks(rows, sizes["n"], asked.join(few, "vec_id", "left_semi"), n_few, codes, CODE_BITS, k)
        found = found.where(F.size("found") >= k).union(again)
    return (found.select("query_id", F.posexplode("found").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def search_blocks(rows: DataFrame, n_rows: int, asked: DataFrame, n_queries: int,
                  codes: BinaryCodes, radius: int, k: int) -> DataFrame:
    """The best ``k`` hits within ``radius`` bits of each query, in order: ``query_id`` and ``found``."""
    n_index, n_asked = -(-n_rows // INDEX_BLOCK), -(-n_queries // QUERY_BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_index))
    asked_block = F.pmod(F.xxhash64("vec_id"), F.lit(n_asked))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = (rows.select("*", F.lit(False).alias("asks"), block.alias("i"), each(n_asked).alias("j"))
             .union(asked.select("*", F.lit(True).alias("asks"), each(n_index).alias("i"), asked_block.alias("j"))))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        asks = part["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "found": []})
        ids, values = part["vec_id"].to_numpy(), np.stack(part["embedding"].to_numpy())
        query_ids, query_values, ids, values = ids[asks], values[asks], ids[~asks], values[~asks]
        index, found = MultiIndex(codes.encode(values)), []
        for query_id, query, code in zip(query_ids, query_values, codes.encode(query_values, queries=True)):
            near = index.within(code, radius)
            near = near[ids[near] != query_id]
            scores = values[near] @ query
            top = best(scores, ids[near], k)
            found.append([{"score": s, "vec_id": i} for s, i in zip(scores[top].tolist(), ids[near][top].tolist())])
        return pd.DataFrame({"query_id": query_ids, "found": found})

    return (pairs.groupBy("i", "j").applyInPandas(search, "query_id long, found array<struct<score: double, vec_id: long>>")
            .groupBy("query_id").agg(F.flatten(F.collect_list("found")).alias("found"))
            .select("query_id", F.slice(F.expr(
                "array_sort(found, (a, b) -> case when a.score > b.score then -1 when a.score < b.score then 1 "
                "when a.vec_id < b.vec_id then -1 when a.vec_id > b.vec_id then 1 else 0 end)"), 1, k).alias("found")))


def search_radius(rows: DataFrame, codes: BinaryCodes, query_ids: np.ndarray, queries: np.ndarray, k: int) -> int:
    """The radius that reaches ``TARGET_RECALL`` of the queries' true neighbours."""
    asked = codes.encode(queries, queries=True)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, values = batch["vec_id"].to_numpy(), np.stack(batch["embedding"].to_numpy())
            own = codes.encode(values)
            for number, (query_id, query, code) in enumerate(zip(query_ids, queries, asked)):
                scores = np.where(ids == query_id, -np.inf, values @ query)
                top = best(scores, ids, k)
                top = top[scores[top] > -np.inf]
                yield pd.DataFrame({"query": number, "score": scores[top],
                                    "bits": np.bitwise_count(own[top] ^ code).sum(axis=1, dtype=np.int64)})

    found = rows.mapInPandas(scan, "query int, score double, bits long")
    nearest = found.selectExpr("*", "row_number() over (partition by query order by score desc, bits) as place")
    bits = nearest.where(F.col("place") <= k).groupBy("bits").count().orderBy("bits").collect()
    wanted, reached = TARGET_RECALL * sum(r["count"] for r in bits), 0
    for r in bits:
        reached += r["count"]
        if reached >= wanted:
            return r["bits"]
    return CODE_BITS
