"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of variable order with frozen
counts. A byte that its context has not seen costs an escape and is then
priced in the next shorter context. The language whose tree codes a text in
the fewest bits wins. Contexts start anew at each word, so a word's code
length is the same wherever it stands.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import text_struct
from tillroll.session import cut_lineage

UNDETERMINED = "und"
MAX_ORDER = 4
# Counts of longer training texts are scaled to this many bytes a language, so that trees keep their size and
# the price of an escape however much text they have learned from.
COUNTED_BYTES = 3_000_000
# Contexts seen less often than this, as scaled, are left out of the trees.
MIN_COUNT = 3
# Letters of training text that a task counts at a time.
HELD_LETTERS = 2_000_000
# A gram is counted as a number: its bytes below, its length above these bits.
GRAM_BITS = 8 * (MAX_ORDER + 1)
CACHE_WORDS = 200_000
CACHED_LENGTH = 48
# A text that costs this many times the usual bits a byte is in no known language. The first bits of a text
# do not count, as a short one proves little.
ODD_COST = 3
FREE_BITS = 64


def spaced_words(text: str) -> list[bytes]:
    return [b" " + w for w in text.lower().encode("utf-8", "replace").split()]


class ContextTrees:
    """Code lengths in bits of a byte after its context, for all languages at once.

    ``counts[language][gram]`` counts the grams of 1 to ``MAX_ORDER + 1``
    bytes: a context followed by a byte. Counts may be scaled.
    """

    def __init__(self, counts: dict[str, dict[bytes, float]]):
        self.languages = sorted(counts)
        n = len(self.languages)
        seen: dict[bytes, np.ndarray] = defaultdict(lambda: np.zeros(n))
        for column, language in enumerate(self.languages):
            for gram, count in counts[language].items():
                seen[gram][column] = count
        followers: dict[bytes, np.ndarray] = defaultdict(lambda: np.zeros((2, n)))
        for gram, count in seen.items():
            followers[gram[:-1]] += (count, count > 0)
        # Escape method C: as many escapes as different bytes have followed.
        # A context that a language has never seen is skipped free of charge.
        escape, self._escapes, self._bits, rows = {}, {}, {}, []
        for context, (total, distinct) in followers.items():
            known = total > 0
            escape[context] = np.where(known, np.log2(np.where(known, (total + distinct) / np.maximum(distinct, 1), 1)), 0)
            self._escapes[context] = len(rows)
            rows.append(escape[context])
        unseen = np.full(n, 8.0)
        for gram in sorted(seen, key=len):
            shorter = rows[self._bits[gram[1:]]] if gram[1:] in self._bits else unseen + escape.get(b"", 0)
            total, distinct = followers[gram[:-1]]
            coded = np.log2(np.maximum(total + distinct, 1) / np.maximum(seen[gram], 1))
            self._bits[gram] = len(rows)
            rows.append(np.where(seen[gram] > 0, coded, escape[gram[:-1]] + shorter))
        self._unseen = len(rows)
        self._rows = np.array([*rows, unseen])
        # Words priced so far, kept by a worker process from task to task.
        self._places: dict[bytes, int] = {}
        self._table = np.zeros((1 << 10, n), np.float32)

    def word_bits(self, word: bytes) -> np.ndarray:
        """Bits that each language needs for ``word``, which begins with a space."""
        bits, escapes, used = self._bits, self._escapes, []
        for end in range(2, len(word) + 1):
            for start in range(max(0, end - MAX_ORDER - 1), end):
                row = bits.get(word[start:end])
                if row is not None:
                    used.append(row)
                    break
                if (row := escapes.get(word[start:end - 1])) is not None:
                    used.append(row)
            else:
                used.append(self._unseen)
        return self._rows[used].sum(axis=0)

    def text_bits(self, words: list[bytes]) -> np.ndarray:
        """Bits that each language needs for all ``words``."""
        if len(self._places) > CACHE_WORDS:
            self._places.clear()
        found, long = list(map(self._places.get, words)), np.zeros(len(self.languages))
        if None in found:
            for i, place in enumerate(found):
                if place is None:
                    if len(words[i]) > CACHED_LENGTH:
                        long += self.word_bits(b" " + words[i])
                    else:
                        found[i] = self._place(words[i])
            found = [place for place in found if place is not None]
        return long + self._table[found].sum(axis=0, dtype=np.float64) if found else long

    def _place(self, word: bytes) -> int:
        place = self._places.get(word)
        if place is None:
            place = self._places[word] = len(self._places)
            if place == len(self._table):
                self._table = np.concatenate([self._table, np.zeros_like(self._table)])
            self._table[place] = self.word_bits(b" " + word)
        return place


def gram_counts(lang: str, words: list[bytes]) -> pd.DataFrame:
    """Counts of the grams of ``words``, which begin with a space; a gram ends behind that space."""
    text = np.frombuffer(b"".join(words), np.uint8)
    place = np.arange(len(text))
    since_space = place - np.maximum.accumulate(np.where(text == 32, place, 0))
    grams, found = np.zeros(len(text), np.int64), []
    for length in range(1, MAX_ORDER + 2):
        grams[length - 1:] |= text[:len(text) - length + 1].astype(np.int64) << 8 * (length - 1)
        found.append(np.unique(grams[since_space >= max(1, length - 1)] | length << GRAM_BITS, return_counts=True))
    return pd.DataFrame({"lang": lang, "gram": np.concatenate([f[0] for f in found]), "n": np.concatenate([f[1] for f in found])})


def gram_bytes(gram: int) -> bytes:
    return (gram & (1 << GRAM_BITS) - 1).to_bytes(gram >> GRAM_BITS, "big")


def train_trees(docs: DataFrame) -> ContextTrees:
    """Learn from ``text`` and ``lang`` of every document that has both."""
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text").cast("bigint")).alias("bytes")).collect()
    scales = docs.sparkSession.createDataFrame([(r["lang"], max(1.0, r["bytes"] / COUNTED_BYTES)) for r in sizes],
                                               "lang string, scale double")

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[bytes]] = defaultdict(list)
        sizes: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held[lang] += spaced_words(text)
                sizes[lang] += len(text)
                if sizes.total() > HELD_LETTERS:
                    yield from (gram_counts(lang, words) for lang, words in held.items())
                    held.clear()
                    sizes.clear()
        yield from (gram_counts(lang, words) for lang, words in held.items())

    counted = (labelled.mapInPandas(grams, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).join(F.broadcast(scales), "lang")
               .select("lang", "gram", (F.col("n") / F.col("scale")).alias("n"))
               .where((F.col("n") >= MIN_COUNT) | (F.shiftright("gram", GRAM_BITS) == 1)))
    counts: dict[str, dict[bytes, float]] = {r["lang"]: {} for r in sizes}
    for part in counted.groupBy("lang").agg(F.collect_list(F.struct("gram", "n")).alias("grams")).toLocalIterator():
        counts[part["lang"]] = {gram_bytes(g["gram"]): g["n"] for g in part["grams"]}
    return ContextTrees(counts)


def language_of(docs: DataFrame, trees: ContextTrees) -> Column:
    """A column ``struct<lang_pred, score, cost>`` for the column ``text``.

    The score is the winner's share of the probability that all languages give
    the text, and the cost is the winner's bits a byte beyond ``FREE_BITS``. Of
    languages that need equal bits the first by name wins. A text that is null
    or has no letters is ``und`` with score 0, and so is every text if no
    language has been learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def make():
        model = shared.value

        def predict(text: str | None) -> tuple[str, float, float]:
            if not text or not model.languages or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, 0.0
            words = text.lower().encode("utf-8", "replace").split()
            bits = model.text_bits(words)
            best = int(bits.argmin())
            cost = max(0.0, float(bits[best]) - FREE_BITS) / (sum(map(len, words)) + len(words))
            return model.languages[best], float(1 / np.exp2(np.minimum(bits[best] - bits, 0)).sum()), cost

        return predict

    return text_struct(make, "lang_pred string, score double, cost double")(F.col("text"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """Drop documents without letters, and those whose text is like none of the labelled languages.

    A text is unlike its best language if it costs ``ODD_COST`` times as many
    bits a byte as half of that language's labelled documents do. If nothing is
    labelled, every text with a letter stays. Null ids and repeated rows are
    judged like any other row.
    """
    trees = train_trees(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Judged once, for the usual costs as well as for the choice; a filter before the cut would judge texts again.
    judged = (cut_lineage(docs.select(F.struct("*").alias("doc"), language_of(docs, trees).alias("l")))
              .where(F.col("l.lang_pred") != UNDETERMINED))
    usual = (judged.where("doc.lang is not null").groupBy("l.lang_pred")
             .agg(F.percentile_approx("l.cost", 0.5).alias("cost")).collect())
    if not usual:
        return judged.select("doc.*")
    # One entry per language.
    limits = F.create_map(*[F.lit(x) for r in usual for x in (r["lang_pred"], ODD_COST * r["cost"])])
    limit = F.coalesce(limits[F.col("l.lang_pred")], F.lit(float("inf")))
    return judged.where(F.col("l.cost") <= limit).select("doc.*")


def held_out(doc_id: Column) -> Column:
    """One quarter of the documents, by ``doc_id``, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1). The
    trees learn only from documents that are not held out and have a ``lang``.
    Repeated rows each get a row, and null ids are never held out.
    """
    trees = train_trees(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(docs, trees).alias("l"))
            .select("doc_id", "held_out", "l.lang_pred", "l.score"))
