"""Byte-level BPE: merging by a priority queue over linked symbols, and decoding.

A text is cut before every single space that a visible character follows.
No token crosses such a cut, so the tokens of a segment never depend on its
neighbours, and a task merges each distinct segment only once.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import tiktoken
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from tillroll.llm.documents import text_struct

VOCABULARY_FILE = "byte_bpe_50k.json"
# Distinct segments that one worker process remembers (about 200 bytes each).
CACHE_SEGMENTS = 1_500_000
# Longer segments are merged each time they occur.
CACHED_LENGTH = 64
# How a byte-level vocabulary cuts a text into words before merging.
WORD_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Scripts on which two libraries' Unicode tables may differ.
RARE_LETTERS = re.compile("[^\u0000-\u052f\u2000-\u206f]").search
# One word, perhaps with marks after it: how such a segment splits is plain.
PLAIN_WORD = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)").fullmatch


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file's text; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + n): b for n, b in enumerate(others)}}


class Bpe:
    """A byte-level BPE vocabulary that encodes segments and decodes ids."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for pair in spec["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.ids[left], self.ids[right]] = len(self.merged)
            self.merged.append(self.ids[left + right])
        letters = self._letters = byte_letters()
        self.token_bytes = [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for token, i in self.ids.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = [i for _, i in sorted((b, self.ids[c]) for c, b in letters.items())]
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def merge(self, word: bytes) -> list[int]:
        """Merge the bytes of one word, lowest rank first, leftmost on ties.

        Symbols form a doubly linked list. A queue entry holds a rank and a
        place; it is stale, and is skipped, when the pair at that place no
        longer has that rank.
        """
        symbols = list(map(self.byte_ids.__getitem__, word))
        n, rank_of = len(symbols), self.ranks.get
        queue = [rank << 32 | i for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
        if not queue:
            return symbols
        heapq.heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            entry = heapq.heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j == n or rank_of((symbols[i], symbols[j])) != rank:
                continue
            symbol = symbols[i] = self.merged[rank]
            symbols[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of((symbol, symbols[k]))) is not None:
                    heapq.heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of((symbols[h], symbol))) is not None:
                heapq.heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def encode_segment(self, segment: str) -> list[int]:
        """The ids of a text without special tokens, word by word."""
        if plain := PLAIN_WORD(segment):
            word, marks = plain.groups()
            return self.merge(word.encode()) + self.merge(marks.encode()) if marks else self.merge(word.encode())
        letters = self._letters
        return [i for word, _ in self._split(segment) for i in self.merge(bytes(map(letters.__getitem__, word)))]

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


class TextEncoder:
    """Encodes whole texts segment by segment with a bounded cache.

    ``encode_segment`` gives the ids of one segment and ``keep`` the form in
    which they are remembered and returned (a tuple, bytes, ...).
    """

    def __init__(self, bpe: Bpe, encode_segment: Callable[[str], list[int]] | None = None,
                 keep: Callable[[list[int]], object] = tuple, limit: int = CACHE_SEGMENTS):
        self._encode, self._keep, self._limit = encode_segment or bpe.encode_segment, keep, limit
        self._cache: dict[str, object] = {}
        self._special = {token: keep([i]) for token, i in bpe.special.items()}
        self._special_cut = re.compile("(" + "|".join(map(re.escape, bpe.special)) + ")") if bpe.special else None
        self._uneven = re.compile(r" \s").search
        self._even_cut = re.compile(r" (?=\S)").split

    def parts(self, text: str) -> list:
        """The kept form of each segment of ``text``, in order."""
        if any(token in text for token in self._special):
            pieces = self._special_cut.split(text)
            return list(chain.from_iterable([self._special[p]] if p in self._special else self._plain(p)
                                            for p in pieces if p))
        return self._plain(text) if text else []

    def _plain(self, text: str) -> list:
        first, *rest = self._even_cut(text) if self._uneven(text) else text.split(" ")
        found = list(map(self._cache.get, rest))
        if None in found:
            for i, part in enumerate(found):
                if part is None:
                    found[i] = self._remember(rest[i])
        return [self._keep(self._encode(first)), *found] if first else found

    def _remember(self, segment: str):
        part = self._cache.get(segment)
        if part is None:
            part = self._keep(self._encode(" " + segment))
            if len(segment) <= CACHED_LENGTH:
                if len(self._cache) >= self._limit:
                    self._cache.clear()
                self._cache[segment] = part
        return part

    def ids(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.parts(text)))


@lru_cache(maxsize=1)
def worker_encoder(vocabulary_json: str) -> tuple[Bpe, TextEncoder]:
    """The vocabulary and its encoder, which a worker process keeps from task to task."""
    bpe = Bpe(vocabulary_json)
    return bpe, TextEncoder(bpe)


def fast_encoder(bpe: Bpe) -> Callable[[str], list[int]]:
    """The same ids as ``TextEncoder.ids``, from compiled merging where it applies.

    Texts with special tokens or rare scripts go through ``TextEncoder``.
    """
    compiled = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, special_tokens={},
                                 mergeable_ranks={bpe.token_bytes[i]: i for i in bpe.ids.values()})
    careful = TextEncoder(bpe)

    def encode(text: str) -> list[int]:
        if RARE_LETTERS(text) or any(token in text for token in bpe.special):
            return careful.ids(text)
        return compiled.encode_ordinary(text)

    return encode


@lru_cache(maxsize=1)
def worker_fast_encoder(vocabulary_json: str) -> Callable[[str], list[int]]:
    """The compiled encoder, which a worker process keeps from task to task."""
    return fast_encoder(Bpe(vocabulary_json))


def encode_round_trip(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """Encode every whole text, decode the ids again, and digest both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256``. A null text counts as empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def make():
        bpe, encoder = worker_encoder(vocabulary.value)
        numbers = [str(i) for i in range(len(bpe.token_bytes))]

        def digest(text: str | None) -> tuple[int, str, str]:
            ids = encoder.ids(text or "")
            decoded = bpe.decode(ids)
            return (len(ids), hashlib.sha256(",".join(map(numbers.__getitem__, ids)).encode()).hexdigest(),
                    hashlib.sha256(decoded.encode()).hexdigest())

        return digest

    digests = text_struct(make, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", digests("text").alias("digest")).select("doc_id", "digest.*")
