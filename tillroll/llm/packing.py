"""Best-fit-decreasing packing of token sequences.

Best fit only asks for the open sequence with the least room that still
suffices. Sequences with equal room are alike, and so are pieces of equal
length; both are therefore handled in groups. A segment tree over the possible
capacities finds the tightest group in logarithmic time, and the whole plan
depends on how many pieces have each length, never on how many there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import worker_fast_encoder
from tillroll.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


class CapacityTree:
    """A segment tree over 0..capacity that knows which rooms are open."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        node = self.leaves + room
        self.open[node] = int(is_open)
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] | self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open room of at least ``length``."""
        node = self.leaves + length
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


class PackingPlan:
    """Where the n-th piece of each length goes.

    ``counts`` holds the number of pieces of each length. Pieces are placed
    from the longest to the shortest, each into the tightest sequence.
    """

    def __init__(self, counts: dict[int, int], capacity: int = SEQUENCE_TOKENS):
        tree, groups = CapacityTree(capacity), defaultdict(list)
        rows: list[tuple[int, int, int, int, int]] = []
        self.n_sequences = 0

        def leave(room: int, first: int, count: int) -> None:
            if room and count:
                groups[room].append((first, count))
                tree.set(room, True)

        for length in sorted(counts, reverse=True):
            left, done = counts[length], 0
            while left:
                room = tree.tightest(length)
                if room is None:
                    opened = -(-left // (capacity // length))
                    leave(capacity, self.n_sequences, opened)
                    self.n_sequences += opened
                    room = capacity
                first, count = groups[room].pop()
                if not groups[room]:
                    tree.set(room, False)
                # A sequence that has just taken a piece is the tightest until no other fits.
                each = room // length
                full = min(count, left // each)
                rest = left - full * each if full < count else 0
                if full:
                    rows.append((length, done, each, first, capacity - room))
                    leave(room - each * length, first, full)
                if rest:
                    rows.append((length, done + full * each, each, first + full, capacity - room))
                    leave(room - rest * length, first + full, 1)
                leave(room, first + full + (rest > 0), count - full - (rest > 0))
                done += full * each + rest
                left -= full * each + rest
        rows.sort()
        self._table = np.array(rows, np.int64).reshape(-1, 5).T

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks (from 0) among equal lengths."""
        lengths, ranks, each, first, offset = self._table
        key = np.int64(1) << np.int64(48)
        row = np.searchsorted(lengths * key + ranks, length * key + rank, side="right") - 1
        nth = rank - ranks[row]
        return first[row] + nth // each[row], offset[row] + nth % each[row] * length


def piece_lengths(n_tokens: int, capacity: int = SEQUENCE_TOKENS) -> list[int]:
    """Cut a document into full pieces, of which the first may be shorter."""
    n_pieces = max(1, -(-n_tokens // capacity))
    return [n_tokens - capacity * (n_pieces - 1)] + [capacity] * (n_pieces - 1)


def cut_pieces(docs: DataFrame, vocabulary_json: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = worker_fast_encoder(vocabulary.value)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = np.array([*encode(text or ""), END_OF_DOCUMENT], "<u4")
                start = 0
                for piece, length in enumerate(piece_lengths(len(ids), capacity)):
                    rows.append((row, piece, start, length, crc32(ids[start:start + length].tobytes())))
                    start += length
            pieces = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            pieces.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None)[pieces["row"]])
            yield pieces.drop(columns="row")

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary_json: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best fit finds.

    Returns the pieces with ``sequence_id`` and ``offset``. A null text counts
    as empty; repeated rows and null ids are packed like any other row.

    Pieces of one length are numbered per stored partition and then offset by
    the counts of earlier partitions, so that no length, however common, has
    to pass through one task.
    """
    pieces = cut_lineage(cut_pieces(docs, vocabulary_json, capacity)).withColumn("part", F.spark_partition_id())
    counts = cut_lineage(pieces.groupBy("length", "part").count())
    plan = PackingPlan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()},
                       capacity)
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = shared.value.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = counts.selectExpr(
        "length", "part", "sum(count) over (partition by length order by part) - count as earlier")
    return (pieces
            .selectExpr("*", "row_number() over (partition by length, part order by doc_id, piece, start, ids_crc32) - 1 as nth")
            .join(before, ["length", "part"])
            .withColumn("place", place("length", F.col("earlier") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*"))
