"""Packed token-id matrices for training, as binary rows.

Each task packs its own documents in blocks, so no token is shuffled. A block
holds thousands of documents, with which best fit fills almost every sequence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import Bpe, fast_encoder
from tillroll.llm.packing import END_OF_DOCUMENT, SEQUENCE_TOKENS, PackingPlan, piece_lengths

BLOCK_TOKENS = 4_000_000
# A document's last id and the filler of unused places are both END_OF_DOCUMENT;
# cu_seqlens tells them apart.
ROW_SCHEMA = ("block long, row int, doc_ids array<long>, starts array<long>, cu_seqlens array<int>, "
              "input_ids binary, position_ids binary")


def pack_block(doc_ids: list, tokens: list[np.ndarray], capacity: int, dtype: np.dtype) -> pd.DataFrame:
    """Pack whole documents; one row per sequence."""
    owner, start, length = [], [], []
    for doc, ids in enumerate(tokens):
        at = 0
        for n in piece_lengths(len(ids), capacity):
            owner.append(doc)
            start.append(at)
            length.append(n)
            at += n
    lengths = np.array(length, np.int64)
    order = np.argsort(lengths, kind="stable")
    firsts = np.searchsorted(lengths[order], lengths[order], side="left")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order)) - firsts
    plan = PackingPlan(Counter(length), capacity)
    sequence, offset = plan.place(lengths, rank)

    matrix = np.full((plan.n_sequences, capacity), END_OF_DOCUMENT, dtype)
    positions = np.zeros((plan.n_sequences, capacity), np.dtype("<u4") if capacity > 1 << 16 else np.dtype("<u2"))
    steps = np.arange(capacity)
    rows: list[tuple[list, list, list]] = [([], [], [0]) for _ in range(plan.n_sequences)]
    for i in np.lexsort((offset, sequence)):
        s, at, n = sequence[i], offset[i], length[i]
        matrix[s, at:at + n] = tokens[owner[i]][start[i]:start[i] + n]
        positions[s, at:at + n] = steps[:n]
        ids, starts, ends = rows[s]
        ids.append(doc_ids[owner[i]])
        starts.append(start[i])
        ends.append(int(at + n))
    out = pd.DataFrame(rows, columns=["doc_ids", "starts", "cu_seqlens"])
    out["input_ids"] = [row.tobytes() for row in matrix]
    out["position_ids"] = [row.tobytes() for row in positions]
    out.insert(0, "row", np.arange(len(out), dtype=np.int32))
    return out


def token_matrices(docs: DataFrame, vocabulary_json: str, capacity: int = SEQUENCE_TOKENS,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every document as token ids in rows of ``capacity`` places.

    ``block`` and ``row`` number the rows. ``input_ids`` holds the row's ids as
    little-endian unsigned integers (16-bit if the vocabulary allows),
    ``position_ids`` counts from 0 again at each segment, and ``cu_seqlens``
    has the segments' cumulative lengths from 0 on. Segment ``i`` holds the ids
    of ``doc_ids[i]`` from place ``starts[i]`` on. Overlong documents are cut,
    never shortened. A null text counts as empty; repeated rows and null ids
    are written like any other.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = Bpe(vocabulary.value)
        encode = fast_encoder(bpe)
        dtype = np.dtype("<u2") if len(bpe.token_bytes) <= 1 << 16 else np.dtype("<u4")
        block = TaskContext.get().partitionId() << 32
        doc_ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                tokens.append(np.array([*encode(text or ""), END_OF_DOCUMENT], dtype))
                doc_ids.append(None if doc_id is None else int(doc_id))
                held += len(tokens[-1])
                if held >= block_tokens:
                    yield pack_block(doc_ids, tokens, capacity, dtype).assign(block=block)
                    doc_ids, tokens, held, block = [], [], 0, block + 1
        if tokens:
            yield pack_block(doc_ids, tokens, capacity, dtype).assign(block=block)

    return docs.select(F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(pack, ROW_SCHEMA)
