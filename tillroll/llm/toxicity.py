"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

One weight vector serves all grades; only the thresholds between neighbouring
grades differ: P(grade > k) = sigmoid(weights . features - threshold[k]).
Features are the words of a text and their first letters, which catch
inflected and compound forms; each counts once, however long the text is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import text_struct
from tillroll.session import cut_lineage

WORDS = re.compile(r"[^\W\d_]+").findall
PREFIXES = (4, 5, 6)
# Labelled documents to learn from, as an expected number for toxic and for clean ones each.
TRAIN_DOCUMENTS = 4000
MAX_FEATURES = 4000
MIN_DOCUMENTS = 5
STEPS, RATE, PENALTY = 500, 0.05, 1e-4


def text_features(text: str) -> list[set[str]]:
    """The different words of a text, then their beginnings of each length."""
    words = set(WORDS(text.lower()))
    return [words, *({w[:n] for w in words if len(w) > n} for n in PREFIXES)]


@dataclass(frozen=True)
class SeverityModel:
    """Feature numbers per kind of feature, their shared weights and the grade thresholds."""

    features: tuple[dict[str, int], ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def active(self, text: str | None) -> list[int]:
        if not text:
            return []
        return [known[f] for known, found in zip(self.features, text_features(text)) for f in known.keys() & found]

    def exceeds(self, text: str | None) -> np.ndarray:
        """The probability of a grade above 0, above 1, and so on."""
        return 1 / (1 + np.exp(self.thresholds - self.weights[self.active(text)].sum()))


def blank_model() -> SeverityModel:
    """A model without features, to which every text is clean."""
    return SeverityModel(tuple({} for _ in range(1 + len(PREFIXES))), np.zeros(0), np.array([20.0, 21.0]))


def fit_cumulative_link(rows: list[list[int]], grades: np.ndarray, n_features: int,
                        counts_as: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood with an L2 penalty, by Adam steps over all rows.

    Thresholds stay in order because each is the one before plus a positive gap.
    ``counts_as`` tells how many documents each row stands for, by default one.
    """
    share = np.full(len(rows), 1 / len(rows)) if counts_as is None else counts_as / counts_as.sum()
    n_grades = int(grades.max(initial=1)) + 1
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([f for r in rows for f in r], np.int64)
    values = np.zeros(n_features + n_grades - 1)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, raw = values[:n_features], values[n_features:]
        gaps = np.exp(raw[1:])
        cuts = np.concatenate([[-np.inf], raw[0] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        eta = np.bincount(row_of, weights[column], len(rows))
        above = 1 / (1 + np.exp(np.clip(cuts[grades] - eta, -40, 40)))
        beyond = 1 / (1 + np.exp(np.clip(cuts[grades + 1] - eta, -40, 40)))
        chance = np.maximum(above - beyond, 1e-9)
        low, high = share * above * (1 - above) / chance, share * beyond * (1 - beyond) / chance
        by_row = high - low
        by_cut = (np.bincount(grades, low, n_grades + 1) - np.bincount(grades + 1, high, n_grades + 1))[1:-1]
        tail = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(column, by_row[row_of], n_features) + PENALTY * weights,
                                tail[:1], tail[1:] * gaps])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    raw = values[n_features:]
    return values[:n_features], raw[0] + np.concatenate([[0], np.cumsum(np.exp(raw[1:]))])


def graded(rows: list[list[int]], toxic: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Severity grades from yes/no labels: 0 clean, 1 toxic, 2 toxic with many telling features."""
    marks = np.array([telling[r].sum() for r in rows])
    middle = np.median(marks[toxic > 0]) if toxic.any() else 0
    return np.where(toxic > 0, 1 + (marks > middle), 0)


def train_severity(docs: DataFrame, labels: DataFrame, train_documents: int = TRAIN_DOCUMENTS) -> SeverityModel:
    """Learn from a bounded sample of ``labels`` (``doc_id``, ``toxic`` 0 or 1) and their texts.

    Toxic and clean documents are drawn at different rates. In the fit each
    counts for as many as it was drawn from, so that the share of toxic ones,
    and with it the verdict on a text, does not depend on the sample's bound.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return blank_model()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("severity")), F.lit(1 << 20)) / (1 << 20)
    drawn_share = np.array([min(1.0, train_documents / sizes[t]) for t in (0, 1)])
    drawn = known.where(draw < F.when(F.col("toxic") == 1, float(drawn_share[1])).otherwise(float(drawn_share[0])))
    sample = cut_lineage(docs.select("doc_id", "text").where("text is not null")
                         .join(F.broadcast(drawn), "doc_id").select("toxic", "text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"]):
                for kind, found in enumerate(text_features(text)):
                    counts[toxic].update((kind, f) for f in found)
        rows = [(kind, f, n, toxic) for toxic in (0, 1) for (kind, f), n in counts[toxic].items()]
        yield pd.DataFrame(rows, columns=["kind", "feature", "n", "toxic"])

    n_clean, n_toxic = (sample.where(F.col("toxic") == t).count() or 1 for t in (0, 1))
    rates = (sample.mapInPandas(count, "kind int, feature string, n long, toxic int")
             .groupBy("kind", "feature").agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("in_toxic"),
                                             F.sum(F.expr("if(toxic = 0, n, 0)")).alias("in_clean"))
             .where(F.col("in_toxic") + F.col("in_clean") >= MIN_DOCUMENTS)
             .withColumn("odds", F.log((F.col("in_toxic") + 0.5) / n_toxic) - F.log((F.col("in_clean") + 0.5) / n_clean)))
    # A feature tells in proportion to how one-sided and how common it is.
    chosen = (rates.withColumn("weight", F.abs("odds") * F.sqrt(F.abs(F.col("in_toxic") / n_toxic - F.col("in_clean") / n_clean)))
              .orderBy(F.desc("weight"), "kind", "feature").limit(MAX_FEATURES).collect())
    features = tuple({} for _ in range(1 + len(PREFIXES)))
    for number, r in enumerate(chosen):
        features[r["kind"]][r["feature"]] = number
    telling = np.array([r["odds"] > 2 for r in chosen])
    blank = SeverityModel(features, np.zeros(len(chosen)), np.zeros(2))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "active": [blank.active(t) for t in batch["text"]]})

    rows = sample.mapInPandas(encode, "toxic int, active array<int>").collect()
    if not rows:
        return blank_model()
    active, toxic = [r["active"] for r in rows], np.array([r["toxic"] for r in rows])
    weights, thresholds = fit_cumulative_link(active, graded(active, toxic, telling), len(chosen), 1 / drawn_share[toxic])
    return SeverityModel(features, weights, thresholds)


def severity_of(docs: DataFrame, model: SeverityModel) -> Column:
    """A column ``struct<severity, grade, toxic>`` for the column ``text``.

    ``severity`` is the expected grade, ``grade`` the median one, and ``toxic``
    tells whether a grade above 0 is more likely than not. A null or empty
    text has no features and is judged by the thresholds alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def score(text: str | None) -> tuple[float, int, bool]:
            exceeds = shared.value.exceeds(text)
            return float(exceeds.sum()), int((exceeds > 0.5).sum()), bool(exceeds[0] > 0.5)

        return score

    return text_struct(make, "severity double, grade int, toxic boolean")(F.col("text"))


def score_severity(docs: DataFrame, labels: DataFrame, train_documents: int = TRAIN_DOCUMENTS) -> DataFrame:
    """Severity of every whole text: ``doc_id``, ``severity``, ``grade`` and ``toxic``.

    Without both toxic and clean labels nothing can be learned, and every text
    counts as clean. Rows with a null or repeated ``doc_id`` are scored like
    any other but do not serve as examples if the id is null.
    """
    model = train_severity(docs, labels, train_documents)
    return docs.select("doc_id", severity_of(docs, model).alias("s")).select("doc_id", "s.*")
