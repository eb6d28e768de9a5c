"""Removal of passages that an earlier document already holds.

A window of words is repeated if the same words also start somewhere in a
document with a smaller id. Hashing every window of a corpus would multiply
its size, so the search goes in two steps:

1. Short anchors are hashed only at places whose remainder lies in a
   difference cover. Wherever two equal windows begin, some offset puts both
   on the cover, so they share an aligned anchor.
2. Around shared anchors, the whole windows are hashed and compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WINDOW_WORDS = 50
# A perfect difference set: every remainder but 0 is a difference of exactly one pair.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
BLOCK_WORDS = 1_000_000
ODD = 0x9E3779B97F4A7C15
# The words that ``bytes.split`` finds, with their places.
WORDS = re.compile(rb"\S+").finditer

ASKED, KNOWN, ANSWERED = 0, 1, 2
# ``span`` packs a request's last place beyond the first, its first place and its state,
# which leaves few bytes to shuffle when the two places are the same.
REQUEST = "key long, id long, row long, span long"


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, built from spans of doubling length."""
    n = max(0, len(hashes) - width + 1)
    total, done, span, spans = np.zeros(n, np.uint64), 0, 1, hashes
    while n:
        factor = np.uint64(pow(ODD, span, 1 << 64))
        if width & span:
            total = total * factor + spans[done:done + n]
            done += span
        if done == width:
            break
        spans = spans[:len(spans) - span] * factor + spans[span:]
        span *= 2
    return total


@dataclass
class Block:
    """The words of some documents in one array, with their documents' ids."""

    row: np.ndarray
    id: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    spans: list

    def __post_init__(self):
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.place = np.arange(len(self.doc)) - self.begin[self.doc]
        self.left = self.sizes[self.doc] - self.place


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
    """Documents that have a window, in blocks of about ``BLOCK_WORDS`` words."""
    held, n = [], 0
    for batch in batches:
        spans = batch["spans"] if "spans" in batch else [None] * len(batch)
        for row, doc_id, text, found in zip(batch["row"], batch["id"], batch["text"], spans):
            words = (text or "").encode().split()
            if len(words) >= WINDOW_WORDS:
                held.append((row, doc_id, len(words), word_hashes(words), found))
                n += len(words)
            if n >= BLOCK_WORDS:
                yield block_of(held)
                held, n = [], 0
    if held:
        yield block_of(held)


def block_of(held: list[tuple]) -> Block:
    row, doc_id, sizes, hashes, spans = zip(*held)
    return Block(np.array(row, np.int64), np.array(doc_id, np.int64), np.array(sizes), np.concatenate(hashes), list(spans))


def requests(block: Block, at: np.ndarray, key: np.ndarray, keep_first: bool, step: int) -> pd.DataFrame:
    """Ask about the hashes ``key`` at the places ``at``, answering what the block itself can.

    Of one key only the smallest document asks, once. The others already have
    their answer; they go on as spans of places, up to ``step`` apart.
    ``keep_first``: a key shared by two documents is an answer for both.
    """
    doc = block.doc[at]
    order = np.lexsort((at, block.row[doc], block.id[doc], key))
    key, at, doc = key[order], at[order], doc[order]
    new = np.r_[True, key[1:] != key[:-1]] if len(key) else np.zeros(0, bool)
    group = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    later = block.id[doc] > block.id[doc[first]][group]
    shared = np.zeros(len(first), bool)
    shared[group[later]] = True
    # Rows that repeat an id ask for themselves, once each.
    asks = np.flatnonzero(~later & (new | np.r_[True, doc[1:] != doc[:-1]][:len(doc)]))
    # Requests leave in the order of the text, so that a shuffle block repeats ids and compresses well.
    asks = asks[np.argsort(at[asks])]
    if keep_first:
        later = shared[group]
        later[asks] = False
    answered = np.sort(at[later])
    breaks = np.flatnonzero(np.r_[True, (np.diff(answered) > step) | (np.diff(block.doc[answered]) > 0)]) if len(answered) else answered
    low, high = answered[breaks], answered[np.r_[breaks[1:], len(answered)] - 1] if len(answered) else answered
    begin, end = np.concatenate([at[asks], low]), np.concatenate([at[asks], high])
    owner = block.doc[begin]
    state = np.repeat(np.array([ASKED, ANSWERED], np.int64), [len(asks), len(low)])
    if keep_first:
        state[:len(asks)] = shared[group[asks]]
    return pd.DataFrame({"key": np.concatenate([key[asks].view(np.int64), block.row[owner[len(asks):]]]),
                         "id": block.id[owner], "row": block.row[owner],
                         "span": (end - begin) << 33 | block.place[begin] << 2 | state})


def anchor_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    covered = np.isin(np.arange(PERIOD), COVER)
    for block in blocks(batches):
        at = np.flatnonzero(covered[block.place % PERIOD] & (block.left >= ANCHOR_WORDS))
        yield requests(block, at, window_hashes(block.hashes, ANCHOR_WORDS)[at], True, PERIOD)


def window_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    covered = np.isin(np.arange(PERIOD), COVER)
    for block in blocks(batches):
        marked = marked_places(block)
        anchors = window_hashes(block.hashes, ANCHOR_WORDS)
        # A document asked only once about an anchor that it repeats.
        at = np.flatnonzero(covered[block.place % PERIOD] & (block.left >= ANCHOR_WORDS))
        at = at[marked[at] | repeated_in_document(block, at, anchors[at], marked[at])]
        edges = np.zeros(len(block.doc) + 1, np.int64)
        np.add.at(edges, np.maximum(at - (PERIOD - 1), block.begin[block.doc[at]]), 1)
        np.add.at(edges, at + 1, -1)
        windows = np.flatnonzero((np.cumsum(edges[:-1]) > 0) & (block.left >= WINDOW_WORDS))
        yield requests(block, windows, window_hashes(block.hashes, WINDOW_WORDS)[windows], False, 1)


def marked_places(block: Block) -> np.ndarray:
    edges = np.zeros(len(block.doc) + 1, np.int64)
    for begin, spans in zip(block.begin, block.spans):
        if spans is not None:
            spans = np.asarray(spans, np.int64)
            np.add.at(edges, begin + (spans >> 32), 1)
            np.add.at(edges, begin + (spans & 0xFFFFFFFF) + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_in_document(block: Block, at: np.ndarray, key: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Which places have a key that a marked place of the same document has."""
    mixed = key * np.uint64(ODD) + block.doc[at].astype(np.uint64)
    return np.isin(mixed, mixed[marked])


def answerable(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, int]]:
    """Requests sorted by key and id, in parts that can be answered, and how many of a part's first rows were in an earlier one.

    A passage found everywhere has a key with very many rows. Once two ids are
    known, the rows so far are handed on, and the first alone stays to answer the rest.
    """
    held, old = None, 0
    for batch in batches:
        part = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if part.empty:
            yield part, 0
            continue
        key, ids = part["key"].to_numpy(), part["id"].to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        if ids[last] < ids[-1]:
            yield part, old
            held, old = part.iloc[last:last + 1], 1
        else:
            yield part.iloc[:last], old
            held, old = part.iloc[last:], old if last == 0 else 0
    if held is not None:
        yield held, old


def answers(keep_first: bool):
    """Answer the requests of a partition that is sorted by key and id."""
    def spans(part: pd.DataFrame) -> pd.DataFrame:
        packed = part["span"].to_numpy()
        start = packed >> 2 & 0x7FFFFFFF
        return pd.DataFrame({"row": part["row"].to_numpy(), "span": start << 32 | start + (packed >> 33)})

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        answered = []

        def asked() -> Iterator[pd.DataFrame]:
            for batch in batches:
                done = (batch["span"].to_numpy() & 3) == ANSWERED
                answered.append(spans(batch[done]))
                yield batch[~done]

        for part, old in answerable(asked()):
            key, ids = part["key"].to_numpy(), part["id"].to_numpy()
            new = np.r_[True, key[1:] != key[:-1]][:len(key)]
            group, first = np.cumsum(new) - 1, np.flatnonzero(new)
            yes = ids > ids[first][group]
            if keep_first:
                shared = np.zeros(len(first), bool)
                shared[group[yes | ((part["span"].to_numpy() & 3) == KNOWN)]] = True
                yes = shared[group]
            yes[:old] = False
            yield pd.concat([*answered, spans(part[yes])])
            answered.clear()
        yield from answered

    return answer


def resolve(requested: DataFrame, keep_first: bool) -> DataFrame:
    """The answered spans of each row: ``row`` and ``spans`` (start and stop in one long)."""
    return (requested.repartition("key").sortWithinPartitions("key", "id")
            .mapInPandas(answers(keep_first), "row long, span long")
            .groupBy("row").agg(F.collect_list("span").alias("spans")))


def removed_words(hashes: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which words lie in a window that starts in ``spans``, or in one equal to it."""
    windows = window_hashes(hashes, WINDOW_WORDS)
    edges = np.zeros(len(windows) + 1, np.int64)
    np.add.at(edges, spans >> 32, 1)
    np.add.at(edges, (spans & 0xFFFFFFFF) + 1, -1)
    starts = np.flatnonzero(np.isin(windows, windows[np.cumsum(edges[:-1]) > 0]))
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW_WORDS] -= 1
    return np.cumsum(edges[:-1]) > 0


def without_words(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without each run of ``gone`` words; everything around a run stays as it is."""
    edges = np.array([word.span() for word in WORDS(text)]).reshape(-1, 2)
    turns = np.diff(np.r_[False, gone, False].astype(np.int8))
    begin, end = edges[np.flatnonzero(turns == 1), 0], edges[np.flatnonzero(turns == -1) - 1, 1]
    return b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)]))


def repeated_passages(docs: DataFrame, row: str) -> DataFrame:
    """Find the places where windows of ``docs`` repeat an earlier document.

    ``row`` names a column that tells rows apart. Returns ``row`` and ``spans``.
    """
    last = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id")
    docs = docs.select("doc_id", "text", row)
    anchors = resolve(docs.select(F.col(row).alias("row"), last, "text").mapInPandas(anchor_requests, REQUEST), keep_first=True)
    return resolve(docs.join(anchors, docs[row] == anchors["row"]).select(anchors["row"], last, "text", "spans")
                   .mapInPandas(window_requests, REQUEST), keep_first=False)


def remove_repeated_passages(docs: DataFrame, into: str = "kept") -> DataFrame:
    """Drop every word that a repeated window of 50 words covers.

    Returns all columns of ``docs`` and a column ``into`` (``struct<n_words,
    n_removed, text>``; the text with the dropped words cut out, its line breaks
    and indentation otherwise untouched), which replaces one of that name. Windows are
    judged on the input, not on what is left. A null text has no words. A null
    ``doc_id`` counts as larger than all others; rows that share a ``doc_id``
    are judged each by itself, and never against each other.
    """
    row = "row_key"
    while row in docs.columns:
        row += "_"
    keyed = docs.drop(into).withColumn(row, F.xxhash64("doc_id", "text"))
    found = repeated_passages(keyed, row)

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            raw = (text or "").encode()
            words, n_removed = raw.split(), 0
            if found is not None:
                gone = removed_words(word_hashes(words), np.asarray(found, np.int64))
                n_removed = int(gone.sum())
                raw = without_words(raw, gone)
            rows.append((len(words), n_removed, raw.decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    columns = [keyed[c] for c in docs.columns if c != into]
    return (keyed.join(found, keyed[row] == found["row"], "left")
            .select(*columns, cut(keyed["text"], found["spans"]).alias(into)))


def passage_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` per document.

    The digest is of the kept words joined by single spaces.
    """
    words = F.trim(F.regexp_replace("kept.text", r"[ \t\n\x0B\f\r]+", " "))
    return (remove_repeated_passages(docs.select("doc_id", "text"))
            .select("doc_id", "kept.n_words", "kept.n_removed", F.sha2(words, 256).alias("kept_sha256")))
