"""Near-duplicates by SimHash and a hierarchical index in Gray order.

Neighbours in Gray order differ in few bits. The index groups consecutive
fingerprints; each node keeps the bits that all fingerprints below it share
and that its ancestors do not yet hold. A search adds up the differences from
the root down and drops a whole group once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.components import connected_components
from tillroll.llm.documents import whole_groups
from tillroll.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
FANOUT = 8
QUERY_SLICE = 8192
# Fingerprints under one key beyond which the key is split further.
HOT_KEY = 200_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array(list(map(xxh64_intdigest, shingles, repeat(HASH_SEED))), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("fp"))


def gray_rank(fp: Column) -> Column:
    """The place of a fingerprint in the Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp


def near_pairs(group: np.ndarray, fp: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within ``max_distance`` bits and one group, in slices.

    ``group`` is ascending, and each group's ``fp`` come in Gray order.
    """
    # Each level: first child of a node, its group, the bits set in all and in any fingerprint below.
    first, of, all_set, any_set = np.arange(len(fp)), group, fp, fp
    levels = [(None, all_set, any_set)]
    while True:
        new = np.r_[True, of[1:] != of[:-1]]
        if new.all():
            break
        starts = np.flatnonzero(new)
        place = np.arange(len(of)) - starts[np.cumsum(new) - 1]
        first = np.flatnonzero(place % FANOUT == 0)
        of, all_set, any_set = of[first], np.bitwise_and.reduceat(all_set, first), np.bitwise_or.reduceat(any_set, first)
        levels.append((np.r_[first, len(place)], all_set, any_set))
    root = np.searchsorted(of, group)
    for begin in range(0, len(fp), QUERY_SLICE):
        query = np.arange(begin, min(begin + QUERY_SLICE, len(fp)))
        node, differences = root[query], np.zeros(len(query), np.int64)
        for (children, node_all, node_any), (_, child_all, child_any) in zip(levels[:0:-1], levels[-2::-1]):
            width = children[node + 1] - children[node]
            child = np.repeat(children[node] - np.r_[0, np.cumsum(width)[:-1]], width) + np.arange(width.sum())
            own = (node_all ^ node_any)[np.repeat(node, width)] & ~(child_all ^ child_any)[child]
            query = np.repeat(query, width)
            differences = np.repeat(differences, width) + np.bitwise_count((fp[query] ^ child_all[child]) & own)
            near = differences <= max_distance
            query, node, differences = query[near], child[near], differences[near]
        yield query[query < node], node[query < node]


def star_links(a: np.ndarray, b: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the smallest name it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    lowest = name[nodes]
    while True:
        both = np.minimum(lowest[a], lowest[b])
        after = lowest.copy()
        np.minimum.at(after, a, both)
        np.minimum.at(after, b, both)
        if (after == lowest).all():
            break
        lowest = after
    moved = lowest != name[nodes]
    return name[nodes][moved], lowest[moved]


def search_keys(distinct: DataFrame) -> DataFrame:
    """Give each fingerprint keys of which near ones share at least one.

    Of three blocks of bits, two differing bits leave one untouched. Where very
    many fingerprints share a block, the same holds for thirds of their other
    bits, which then split that key without losing a pair.
    """
    blocks = [(0, 21), (21, 21), (42, 22)]
    keyed = distinct.select("*", F.explode(F.array(*[
        F.struct(F.lit(shift).alias("shift"), F.lit(width).alias("width"),
                 F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for shift, width in blocks])).alias("b")).select("fp", "id", "b.*").withColumn("key", F.xxhash64("shift", "value"))
    hot = keyed.groupBy("key").count().where(F.col("count") > HOT_KEY).select("key", F.lit(True).alias("hot"))
    rest = F.expr("(shiftrightunsigned(fp, 0) & (shiftleft(1L, shift) - 1)) | "
                  "if(shift = 42, 0L, shiftleft(shiftrightunsigned(fp, shift + width), shift))")
    thirds = F.array(*[F.xxhash64("key", F.lit(i), F.shiftrightunsigned(rest, 15 * i).bitwiseAND(F.lit((1 << 15) - 1)))
                       for i in range(3)])
    return keyed.join(hot, "key", "left").select(
        "fp", "id", F.explode(F.when(F.col("hot"), thirds).otherwise(F.array("key"))).alias("key"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by at most two differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that links reach. Texts without
    words have fingerprint zero and are linked like any other. A null
    ``doc_id`` names no component: such a row gets the component of the
    documents with exactly its fingerprint, if there are any, else null.

    Equal fingerprints count once in the search, and each task returns links to
    the smallest member it has found instead of all pairs.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("id")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(batches, "key"):
            crowded = part["key"].duplicated(keep=False).to_numpy()
            key, ids = part["key"].to_numpy()[crowded], part["id"].to_numpy()[crowded]
            fp = part["fp"].to_numpy()[crowded].view(np.uint64)
            if len(fp):
                for a, b in near_pairs(key, fp, MAX_DISTANCE):
                    yield pd.DataFrame(dict(zip("ab", star_links(a, b, ids))))

    links = (search_keys(distinct.where("id is not null")).withColumn("rank", gray_rank(F.col("fp")))
             .repartition("key").sortWithinPartitions("key", "rank").select("key", "fp", "id")
             .mapInPandas(link, "a long, b long"))
    named = distinct.join(connected_components(links), F.col("id") == F.col("node"), "left").select(
        F.col("fp"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
