"""Alignment of two tokenizers over the same texts.

Where a token of either vocabulary ends at the same byte, the text falls into
groups that both sides write in full. Inside them, tokens that share bytes are
linked. How many documents hold a link of two ids tells which id of one
vocabulary stands for which of the other, for example to carry embeddings over
to a new tokenizer.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import Bpe, fast_encoder
from tillroll.session import new_run_folder
from tillroll.sources.sinks import write_table

PIECE_FILE = "piece_bpe_32k.model"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>").fullmatch
# Pairs that hold more than this share of all links between documents and pairs are looked up in every task.
# There can be at most 1 / FREQUENT_SHARE of them.
FREQUENT_SHARE = 1e-5
DOCUMENT_LINKS = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                  "pairs array<long>, times array<int>")
# Documents handed to the encoders at a time.
CHUNK = 64


def read_piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The piece model's file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        return file.read()


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For each end in ``short``, the place of the first end in ``long`` that is not before it.

    Both lists ascend. The search leaps ahead from the last place in doubling
    steps and then halves the last leap, so its cost follows the distance.
    """
    places, at, last = [], 0, len(long) - 1
    for end in short:
        if long[at] < end:
            at += 1
            if long[at] < end:
                step = 1
                while at + step < last and long[at + step] < end:
                    at += step
                    step *= 2
                at = bisect_left(long, end, at + 1, min(at + step, last))
        places.append(at)
    return places


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two divisions of the same bytes.

    Returns the places in both lists at which a group ends, and the places in
    both lists of each link. The shorter list drives the search; the ranks at
    which its tokens begin and end in the longer one bound their links.
    """
    if len(a_ends) > len(b_ends):
        b_cut, a_cut, b_link, a_link = overlaps(b_ends, a_ends)
        return a_cut, b_cut, a_link, b_link
    upto = np.array(gallop(a_ends.tolist(), b_ends.tolist()), np.int64)
    common = b_ends[upto] == a_ends
    begin = np.r_[0, (upto + common)[:-1]]
    count = upto - begin + 1
    a_link = np.repeat(np.arange(len(a_ends)), count)
    b_link = np.arange(len(a_link)) - np.repeat(np.cumsum(count) - count - begin, count)
    return np.flatnonzero(common), upto[common], a_link, b_link


class Aligner:
    """Encodes texts with both vocabularies and aligns the results."""

    def __init__(self, vocabulary_json: str, piece_model: bytes):
        bpe = Bpe(vocabulary_json)
        # The names of special tokens are plain text in a document.
        bpe.special = {}
        self._a = fast_encoder(bpe)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self._b_bytes = [bytes([int(byte[1], 16)]) if (byte := BYTE_PIECE(piece)) else piece.replace("▁", " ").encode()
                         for piece in pieces]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, t)), np.int64) for t in (bpe.token_bytes, self._b_bytes))
        self.width = len(self._b_bytes)
        numbers = range(max(len(bpe.token_bytes), self.width))
        self._written = [f"{i}{mark}" for mark in ",|;" for i in numbers]
        self._numbers = len(numbers)

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """Token counts, groups, links and the distinct linked pairs of each text."""
        for text, b in zip(texts, self._b.encode([t or "" for t in texts], num_threads=1)):
            spaced = " " + text if text else ""
            # Byte-level tokens always spell their text; pieces may not.
            if text and b"".join(map(self._b_bytes.__getitem__, b)) == spaced.encode():
                yield self._aligned(np.array(self._a(spaced)), np.array(b))
            else:
                yield 0, 0, 0, 0, "", [], []

    def _aligned(self, a: np.ndarray, b: np.ndarray) -> tuple:
        a_cut, b_cut, a_link, b_link = overlaps(np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b]))
        pairs, times = np.unique(a[a_link] * self.width + b[b_link], return_counts=True)
        return len(a), len(b), len(a_cut), len(a_link), self._write(a, b, a_cut, b_cut), pairs, times

    def _write(self, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> str:
        """All groups as text: ids joined by commas, both sides of a group by a bar, groups by semicolons."""
        a, b = a.copy(), b.copy()
        a[a_cut] += self._numbers
        b[b_cut] += 2 * self._numbers
        tokens = np.empty(len(a) + len(b), np.int64)
        # A token stands behind all earlier tokens of its side and those groups of the other side that precede it.
        tokens[np.arange(len(a)) + np.repeat(np.r_[0, b_cut[:-1] + 1], np.diff(a_cut, prepend=-1))] = a
        tokens[np.arange(len(b)) + np.repeat(a_cut + 1, np.diff(b_cut, prepend=-1))] = b
        return "".join(map(self._written.__getitem__, tokens.tolist()))[:-1]


@lru_cache(maxsize=1)
def worker_aligner(vocabulary_json: str, piece_model: bytes) -> Aligner:
    """The aligner, which a worker process keeps from task to task."""
    return Aligner(vocabulary_json, piece_model)


def document_links(docs: DataFrame, vocabulary_json: str, piece_model: bytes) -> DataFrame:
    """Align both vocabularies over every whole text.

    Returns ``row`` (which tells rows apart), ``doc_id``, counts, ``groups`` and
    the distinct linked ``pairs`` (the first id times the size of the second
    vocabulary, plus the second id) with how many ``times`` each is linked.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary_json, piece_model))
    names = [field.split()[0] for field in DOCUMENT_LINKS.split(", ")]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = worker_aligner(*shared.value)
        for batch in batches:
            for first in range(0, len(batch), CHUNK):
                part = batch.iloc[first:first + CHUNK].reset_index(drop=True)
                found = pd.DataFrame(list(aligner.align(part["text"].tolist())), columns=names[2:])
                yield pd.concat([part[["row", "doc_id"]], found], axis=1)

    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInPandas(align, DOCUMENT_LINKS))


def pair_counts(links: DataFrame, width: int) -> DataFrame:
    """In how many documents each ``pair`` is linked, and whether that is the most for its first id."""
    counts = links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    return counts.selectExpr("pair", "n", f"n = max(n) over (partition by pair div {width}) as best")


def align_tokenizers(docs: DataFrame, vocabulary_json: str, piece_model: bytes) -> DataFrame:
    """How both vocabularies divide every document, and how usual its links are in all documents.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links that are the most usual ones of their first id), ``count_sum`` (the
    sum of all links' document counts) and ``groups_sha256``, which is empty
    without tokens. A text that is null or empty, or that the piece model
    changes, has no tokens. Rows that share an id count as different documents.

    A few pairs occur in most documents. They are looked up in every task, and
    only the many rare ones, none of which is hot, are joined by shuffling.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "alignment")
    width = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    # The groups are about as long as the texts, so only their digests are stored and joined.
    digested = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    links = write_table(document_links(docs, vocabulary_json, piece_model).select("*", digested).drop("groups"), f"{folder}/links")
    counts = write_table(pair_counts(links, width), f"{folder}/pairs")
    least = FREQUENT_SHARE * (counts.agg(F.sum("n")).first()[0] or 0)
    frequent, rare = F.broadcast(counts.where(F.col("n") > least)), counts.where(F.col("n") <= least)
    each = links.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("times")).alias("count_sum")]
    usual = each.join(frequent, "pair").groupBy("row").agg(*sums)
    unusual = each.join(frequent, "pair", "left_anti").join(rare, "pair").groupBy("row").agg(*sums)
    totals = usual.union(unusual).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (links.join(totals, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
