"""Quality rules whose cutoffs carry a guarantee against false rejection.

Each rule compares one share of a text (symbols, repeated lines, shouting, ...)
with a cutoff. All cutoffs tighten together along a ladder of levels. On the
labelled documents of a stratum, the levels are tested from the loosest on:
a level stands if an exact binomial test shows that, with high confidence, it
rejects at most the allowed share of good documents.
"""

from __future__ import annotations

from collections import defaultdict
from math import exp, lgamma, log, log1p

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import text_struct
from tillroll.session import cut_lineage

SYMBOLS = "[#*$%&|<>]"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

LEVELS = 16
# Cutoff of each rule at the loosest and at the strictest level.
CUTOFFS = {
    "symbols_per_char": (0.50, 0.05),
    "marks_per_word": (2.0, 0.20),
    "capital_letters": (0.95, 0.50),
    "repeated_lines": (0.90, 0.30),
    "repeated_words": (0.30, 0.15),
}
LADDER = np.linspace(*np.array(list(CUTOFFS.values())).T, LEVELS)

FEATURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, level int")


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """How many words lie in windows of ``width`` words that occur twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def make_features():
    symbols = SYMBOLS[1:-1]
    capitals = bytes(range(ord("A"), ord("Z") + 1))
    small = capitals.lower()

    def features(text: str | None) -> tuple:
        text = text or ""
        data = text.encode()
        words = data.split()
        word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
        n_symbols = sum(map(text.count, symbols))
        lines = [line for line in data.split(b"\n") if line and not line.isspace()]
        n_dup_lines = len(lines) - len(set(lines))
        n_repeat = repeated_window_words(words)
        n_capitals = len(data) - len(data.translate(None, capitals))
        n_letters = n_capitals + len(data) - len(data.translate(None, small))
        shares = (n_symbols / max(word_chars, 1), (text.count("!") + text.count("|")) / max(len(words), 1),
                  n_capitals / max(n_letters, 1), n_dup_lines / max(len(lines), 1), n_repeat / max(len(words), 1))
        rejecting = (np.array(shares) > LADDER).any(axis=1)
        base_failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * len(words)
        return (len(words), word_chars, n_symbols, n_dup_lines, n_repeat, base_failed,
                int(rejecting.argmax()) if rejecting.any() else LEVELS)

    return features


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials."""
    return sum(exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p))
               for i in range(k + 1))


def certified_levels(good: dict[str | None, dict[int, int]], max_false_rejection: float,
                     error: float) -> dict[str | None, int]:
    """The strictest level of each stratum that holds, or -1.

    ``good`` counts a stratum's good documents by the first level that rejects
    them. The strata share ``error`` equally (Bonferroni). Within a stratum the
    levels are tested in a fixed order up to the first failure, which needs no
    further correction.
    """
    levels = {}
    for stratum, counts in good.items():
        n, rejected, levels[stratum] = sum(counts.values()), 0, -1
        for level in range(LEVELS):
            rejected += counts.get(level, 0)
            if rejected > n * max_false_rejection or binomial_cdf(rejected, n, max_false_rejection) > error / len(good):
                break
            levels[stratum] = level
    return levels


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                  max_false_rejection: float = 0.01, error: float = 0.05) -> DataFrame:
    """Word counts of every whole text and whether the rules keep it.

    Documents with fewer than 20 words, or with more than 30 % of their words
    in repeated windows, fail the base rules. The others are kept unless they
    are rejected at the level certified for their ``stratum`` by ``labels``
    (``doc_id``, ``quality`` 1 for good). A stratum with too few good labels to
    certify anything rejects nothing. A null text has no words; rows with a
    null or repeated ``doc_id`` are judged like any other.
    """
    features = text_struct(make_features, FEATURES)
    judged = cut_lineage(docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"),
                                     features("text").alias("f")).select("doc_id", "stratum", "f.*"))
    good_ids = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    good: dict[str | None, dict[int, int]] = defaultdict(dict)
    for row in (judged.where("not base_failed").join(good_ids, "doc_id", "left_semi")
                .groupBy("stratum", "level").count().collect()):
        good[row["stratum"]][row["level"]] = row["count"]
    levels = certified_levels(good, max_false_rejection, error)
    certified = F.broadcast(docs.sparkSession.createDataFrame(list(levels.items()), "stratum string, certified int"))
    return (judged.join(certified.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("level") > F.coalesce("certified", F.lit(-1)))).alias("kept"),
                    "stratum", "level", "certified"))
