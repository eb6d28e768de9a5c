"""Customer segmentation: standardisation, k-means, centres, profiles and silhouettes.

Iterative k-means keeps the z table materialised in the checkpoint folder
and runs one aggregation per round for all models that are being fitted. It
returns the sums behind the new centres and the count of changed assignments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schema import FEATURES
from tillroll.session import cut_lineage

Z_COLUMNS = tuple(f"z_{f}" for f in FEATURES)
CENTER_COLUMNS = tuple(f"c_{f}" for f in FEATURES)
DEFAULT_K = 3
MAX_ROUNDS = 300
# Customers that one task assigns in a k-means round.
CUSTOMERS_PER_TASK = 200_000
# Customers per block of the exact silhouette; a task holds two blocks, and distances for some of their rows.
SILHOUETTE_BLOCK = 4096
DISTANCE_ROWS = 256
# Anchor customers per draw of the sampled silhouette, and the most draws before all customers are scored.
ANCHORS = 1000
MAX_DRAWS = 32
HASH_RANGE = 1 << 30
# Standard deviations that a normal estimate leaves in one of a thousand cases.
CONFIDENCE_DEVIATIONS = 3.29


def feature_scale(features: DataFrame, columns=FEATURES) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each feature."""
    stats = features.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
                         *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns]).first()
    return {c: (stats[f"m_{c}"], stats[f"s_{c}"]) for c in columns}


def standardize(features: DataFrame, scale: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """z = (x - mean) / population sd per feature; 0 where the sd is 0.

    ``scale`` holds means and deviations of an earlier period; without it they come from ``features``.
    """
    cols = [F.col("customer_id")]
    for c, (mean, sd) in (scale or feature_scale(features)).items():
        if not sd:
            cols.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            cols.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return features.select(*cols)


def _sq_dist(center: list[float], zcols=Z_COLUMNS) -> Column:
    total = None
    for c, v in zip(zcols, center):
        d = F.col(c) - F.lit(float(v))
        total = d * d if total is None else total + d * d
    return total


def nearest_center(centers: list[list[float]], zcols=Z_COLUMNS) -> Column:
    """Index of the nearest centre (squared Euclidean), the lowest index on a tie."""
    options = [F.struct(_sq_dist(c, zcols).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centers)]
    best = F.least(*options) if len(options) > 1 else options[0]
    return best["i"].cast("int")


@dataclass
class Fit:
    """A k-means model: its final centres, those of the last assignment, and each cluster's customers then."""

    centers: list[list[float]]
    assigning: list[list[float]]
    sizes: list[int]


def _nearest(points: np.ndarray, centers: list[list[float]]) -> np.ndarray:
    """What ``nearest_center`` gives, for the columns of ``points``; sums run in the same order."""
    distances = np.zeros((len(centers), points.shape[1]))
    for i, center in enumerate(centers):
        for value, column in zip(center, points):
            distances[i] += (column - value) ** 2
    return distances.argmin(axis=0)


def _assignment_round(z: DataFrame, models: dict[int, list[list[list[float]]]], zcols) -> dict[int, list]:
    """One assignment of all customers in all ``models``, each given by its latest centres and those before.

    Centres travel as data with a vectorised function, so no round compiles a
    query of its own. Returns (cluster, customers, changed, sums) per model.
    """
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {m: np.zeros((len(centers[-1]), len(zcols) + 2)) for m, centers in models.items()}
        for batch in batches:
            points = batch.to_numpy("float64").T
            for m, centers in models.items():
                labels, k = _nearest(points, centers[-1]), len(centers[-1])
                moved = labels != _nearest(points, centers[-2]) if len(centers) > 1 else np.ones(len(labels), bool)
                totals[m] += np.stack([np.bincount(labels, weights, k) for weights in (None, moved, *points)], axis=1)
        yield pd.DataFrame([(m, cluster, int(n), int(changed), sums) for m, rows in totals.items()
                            for cluster, (n, changed, *sums) in enumerate(rows)],
                           columns=["model", "cluster", "n", "changed", "sums"])

    partial = z.mapInPandas(assign, "model int, cluster int, n long, changed long, sums array<double>")
    found: dict[int, list] = {m: [] for m in models}
    for r in partial.groupBy("model", "cluster").agg(F.sum("n"), F.sum("changed"), *[
            F.sum(F.col("sums")[i]) for i in range(len(zcols))]).collect():
        found[r[0]].append((r[1], r[2], r[3], r[4:]))
    return found


def lloyd(z: DataFrame, starts: list[list[list[float]]], max_rounds: int = MAX_ROUNDS, zcols=Z_COLUMNS) -> list[Fit]:
    """Run assignment rounds from each set of start centres until no assignment changes.

    All models advance together, with one Spark job per round; those that have
    converged drop out. A centre without customers stays where it is.
    """
    z = z.select(*zcols)
    z = z.coalesce(max(1, -(-z.count() // CUSTOMERS_PER_TASK))).persist()
    fits: dict[int, Fit] = {}
    running = {m: [[list(map(float, c)) for c in start]] for m, start in enumerate(starts)}
    try:
        for round_no in range(1, max_rounds + 1):
            if not running:
                break
            for m, rows in _assignment_round(z, running, zcols).items():
                current = running[m][-1]
                moved, sizes = [list(c) for c in current], [0] * len(current)
                for cluster, n, _, sums in rows:
                    if n:
                        moved[cluster], sizes[cluster] = [total / n for total in sums], n
                running[m] = [current, moved]
                if round_no == max_rounds or round_no > 1 and not sum(row[2] for row in rows):
                    fits[m] = Fit(moved, current, sizes)
                    del running[m]
    finally:
        z.unpersist()
    return [fits[m] for m in range(len(starts))]


def start_centers(z: DataFrame, k: int, zcols=Z_COLUMNS) -> list[list[float]]:
    """z vectors of the k customers with the smallest ids."""
    rows = z.orderBy("customer_id").limit(k).collect()
    return [[float(r[c]) for c in zcols] for r in rows]


def kmeans_fixed_start(z: DataFrame, k: int = DEFAULT_K, max_rounds: int = MAX_ROUNDS):
    """Reproducible k-means from the k smallest customer ids; returns (assigned z, centres)."""
    z = cut_lineage(z)
    fit, = lloyd(z, [start_centers(z, k)], max_rounds)
    return z.withColumn("cluster", nearest_center(fit.assigning)), fit.centers


def fixed_fits(z: DataFrame, ks: list[int]) -> list[Fit]:
    """``kmeans_fixed_start`` for several numbers of clusters at once."""
    start = start_centers(z, max(ks, default=0))
    return lloyd(z, [start[:k] for k in ks])


def seeded_fits(z: DataFrame, ks: list[int], seed: int = 42, max_rounds: int = MAX_ROUNDS) -> list[Fit]:
    """Converged models from seeded k-means|| starts, for several numbers of clusters at once.

    Every customer ends up nearest to the mean of its own cluster. Clusters
    left empty start again at the customers farthest from their centres.
    """
    vectors = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="_v").transform(z)
    distinct = z.select(*Z_COLUMNS).distinct().limit(max(ks, default=0)).count()
    starts = {}
    for m, k in enumerate(ks):
        centers = [list(map(float, c)) for c in KMeans(k=k, seed=seed, maxIter=1, featuresCol="_v").fit(vectors).clusterCenters()] \
            if k > 1 else [[0.0] * len(Z_COLUMNS)]
        starts[m] = centers + centers[-1:] * (k - len(centers))
    fits: dict[int, Fit] = {}
    for _ in range(max(ks, default=0) + 1):
        fits |= dict(zip(starts, lloyd(z, list(starts.values()), max_rounds)))
        again = [m for m in starts if 0 in fits[m].sizes and distinct >= ks[m]]
        starts = {m: _refilled(z, fits[m]) for m in again}
        if not starts:
            break
    return [fits[m] for m in range(len(ks))]


def _refilled(z: DataFrame, fit: Fit) -> list[list[float]]:
    """The centres of ``fit``, with those of empty clusters moved to the customers farthest from their own."""
    empty = [i for i, n in enumerate(fit.sizes) if not n]
    far = (z.withColumn("cluster", nearest_center(fit.assigning)).withColumn("_d", _own_distance(fit.centers))
           .orderBy(F.desc("_d"), "customer_id").limit(len(empty)).collect())
    moved = {i: [float(r[c]) for c in Z_COLUMNS] for i, r in zip(empty, far)}
    return [moved.get(i, center) for i, center in enumerate(fit.centers)]


def kmeans_seeded(z: DataFrame, k: int = DEFAULT_K, seed: int = 42, max_rounds: int = MAX_ROUNDS):
    """The seeded model of one number of clusters; returns (assigned z, centres)."""
    z = cut_lineage(z)
    fit, = seeded_fits(z, [k], seed, max_rounds)
    return z.withColumn("cluster", nearest_center(fit.assigning)), fit.centers


def _own_distance(centers: list[list[float]], label: str = "cluster") -> Column:
    expr = None
    for i, c in enumerate(centers):
        d = _sq_dist(c)
        expr = F.when(F.col(label) == i, d) if expr is None else expr.when(F.col(label) == i, d)
    return expr


def inertia(assigned: DataFrame, centers: list[list[float]]) -> float:
    return inertias(assigned, {"cluster": centers})[0]


def inertias(assigned: DataFrame, centers: dict[str, list[list[float]]]) -> list[float]:
    """Sum of squared distances to the own centre, for each label column with its centres."""
    if not centers:
        return []
    sums = assigned.agg(*[F.sum(_own_distance(c, label)).alias(label) for label, c in centers.items()]).first()
    return [float(total or 0.0) for total in sums]


def sweep(z: DataFrame, ks: list[int], seeded: bool = False) -> DataFrame:
    """Inertia and mean silhouette of k-means for every number of clusters below the number of customers."""
    z = cut_lineage(z)
    n = z.count()
    ks = [k for k in ks if k < n]
    fits = dict(zip((f"k{k}" for k in ks), seeded_fits(z, ks) if seeded else fixed_fits(z, ks)))
    labelled = cut_lineage(z.select("*", *[nearest_center(fit.assigning).alias(label) for label, fit in fits.items()]))
    spread = inertias(labelled, {label: fit.centers for label, fit in fits.items()})
    return z.sparkSession.createDataFrame(list(zip(ks, spread, mean_silhouettes(labelled, list(fits)))),
                                          "k int, inertia double, silhouette double")


def centers_table(spark, centers: list[list[float]]) -> DataFrame:
    schema = "cluster int, " + ", ".join(f"{c} double" for c in CENTER_COLUMNS)
    return spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(centers)], schema)


def scale_table(spark, scale: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    return spark.createDataFrame([(f, *values) for f, values in scale.items()], "feature string, mean double, deviation double")


def place_customers(features: DataFrame, scale: DataFrame, centers: DataFrame) -> DataFrame:
    """Put customers into the stored segments that ``scale_table`` and ``centers_table`` describe."""
    stored = {r["feature"]: (r["mean"], r["deviation"]) for r in scale.collect()}
    points = [[r[c] for c in CENTER_COLUMNS] for r in centers.orderBy("cluster").collect()]
    cluster = nearest_center(points) if points else F.lit(None).cast("int")
    return (standardize(features, {f: stored[f] for f in FEATURES})
            .select("customer_id", cluster.alias("cluster")))


def with_features(assigned: DataFrame, features: DataFrame) -> DataFrame:
    return features.join(assigned.select("customer_id", "cluster"), "customer_id")


def cluster_profiles(segments: DataFrame) -> DataFrame:
    return (segments.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 *[F.avg(F.col(f).cast("double")).alias(f"avg_{f}") for f in FEATURES]))


def cluster_scatter(segments: DataFrame) -> DataFrame:
    return segments.select("customer_id", "total_purchase", "invoice_count", "cluster")


def cluster_box(segments: DataFrame, value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per cluster: quartiles by linear interpolation, Tukey whiskers."""
    v = F.col(value).cast("double")
    quart = (segments.groupBy("cluster")
             .agg(F.count(v).alias("n"), F.min(v).alias("minimum"), F.max(v).alias("maximum"),
                  F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"))
             .select("cluster", "n", "minimum", "maximum", F.col("_q")[0].alias("q1"),
                     F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("cluster", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    whisk = (segments.join(F.broadcast(fences), "cluster")
             .groupBy("cluster")
             .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("_lw"),
                  F.max(F.when(v <= F.col("_hi"), v)).alias("_uw")))
    stats = quart.join(whisk, "cluster")
    stats = (stats.withColumn("lower_whisker", F.least("_lw", "q1"))
                  .withColumn("upper_whisker", F.greatest("_uw", "q3")))
    bounds = stats.select("cluster", "lower_whisker", "upper_whisker")
    outliers = (segments.join(F.broadcast(bounds), "cluster")
                .groupBy("cluster")
                .agg(F.sum(((v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).cast("long"))
                     .alias("outlier_count")))
    return (stats.join(outliers, "cluster")
            .select("cluster", "n", "minimum", "lower_whisker", "q1", "median", "q3", "upper_whisker",
                    "maximum", "outlier_count"))


def cluster_country_counts(segments: DataFrame) -> DataFrame:
    return (segments.groupBy("cluster", "country_code")
            .agg(F.count(F.lit(1)).alias("customer_count")))


def cluster_top_countries(segments: DataFrame, dictionary: DataFrame, n: int = 5) -> DataFrame:
    counts = cluster_country_counts(segments)
    order = Window.partitionBy("cluster").orderBy(F.desc("customer_count"), F.asc("country_code"))
    top = counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return (top.join(dictionary.select("country_code", "country"), "country_code", "left")
            .select("cluster", "rank", "country_code", "country", "customer_count"))


# (labelling, cluster) and its number of customers, for every non-empty cluster.
Sizes = list[tuple[tuple[int, int], int]]


def _members(labels: pd.Series, sizes: Sizes) -> np.ndarray:
    """For each point, 1 in the column of every entry of ``sizes`` that it belongs to."""
    stacked = np.stack(labels.to_numpy())
    return np.stack([stacked[:, i] == cluster for (i, cluster), _ in sizes], axis=1).astype("float64")


def _distances(left: pd.Series, right: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    """Distances from the left points to all right ones, some rows at a time, with the first row's place."""
    left, right = np.stack(left.to_numpy()), np.stack(right.to_numpy())
    for start in range(0, len(left), DISTANCE_ROWS):
        part = left[start:start + DISTANCE_ROWS]
        squares = np.zeros((len(part), len(right)))
        for feature in range(left.shape[1]):
            squares += np.subtract.outer(part[:, feature], right[:, feature]) ** 2
        yield start, np.sqrt(squares)


def _block_sums(points: DataFrame, sizes: Sizes, block: int) -> DataFrame:
    """Distance sums from each point to every cluster, one task per pair of blocks.

    A distance serves both of its points, so each pair of blocks meets once.
    """
    blocks = max(1, -(-points.count() // block))
    own = F.pmod(F.hash("customer_id"), F.lit(blocks))
    left = points.select("*", own.alias("_left"), F.explode(F.sequence(own, F.lit(blocks - 1))).alias("_right"))
    right = points.select("*", own.alias("_right"), F.explode(F.sequence(F.lit(0), own)).alias("_left"))

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"customer_id": pd.Series([], dtype="int64"), "sums": pd.Series([], dtype="object")})
        of_a, of_b = _members(a["labels"], sizes), _members(b["labels"], sizes)
        from_a, from_b = np.zeros(of_a.shape), np.zeros(of_b.shape)
        for start, distances in _distances(a["z"], b["z"]):
            rows = slice(start, start + len(distances))
            from_a[rows] = distances @ of_b
            from_b += distances.T @ of_a[rows]
        found = [pd.DataFrame({"customer_id": a["customer_id"], "sums": list(from_a)})]
        if a["_left"].iloc[0] != b["_right"].iloc[0]:
            found.append(pd.DataFrame({"customer_id": b["customer_id"], "sums": list(from_b)}))
        return pd.concat(found)

    return (left.groupBy("_left", "_right").cogroup(right.groupBy("_left", "_right"))
            .applyInPandas(run, "customer_id long, sums array<double>"))


def _anchor_sums(points: DataFrame, anchors: DataFrame, sizes: Sizes) -> DataFrame:
    """Distance sums from a bounded sample of anchors to all points, in one pass over the points."""
    sample = points.join(anchors.select("customer_id"), "customer_id").select("customer_id", "z").toPandas()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(sample), len(sizes)))
        for batch in batches:
            if len(batch) and len(sample):
                members = _members(batch["labels"], sizes)
                for start, distances in _distances(sample["z"], batch["z"]):
                    total[start:start + len(distances)] += distances @ members
        yield pd.DataFrame({"customer_id": sample["customer_id"], "sums": list(total)})

    return points.select("labels", "z").mapInPandas(run, "customer_id long, sums array<double>")


def _silhouettes(assigned: DataFrame, labels: list[str], anchors: DataFrame | None, block: int) -> DataFrame:
    """Per customer, a struct ``s<i>`` of cluster, a, b and silhouette for the i-th label column.

    Each distance is computed once for all label columns.
    """
    points = cut_lineage(assigned.select("customer_id", F.array(*labels).alias("labels"), F.array(*Z_COLUMNS).alias("z")))
    counts = points.select(F.posexplode("labels").alias("i", "cluster")).groupBy("i", "cluster").count().collect()
    sizes = sorted(((r["i"], r["cluster"]), r["count"]) for r in counts)
    sums = _block_sums(points, sizes, block) if anchors is None else _anchor_sums(points, anchors, sizes)
    totals = (sums.groupBy("customer_id").agg(*[F.sum(F.col("sums")[g]).alias(f"_{g}") for g in range(len(sizes))])
              .join(points.select("customer_id", "labels"), "customer_id"))
    return totals.select("customer_id", *[_silhouette(i, sizes).alias(f"s{i}") for i in range(len(labels))])


def _silhouette(i: int, sizes: Sizes) -> Column:
    own, nothing = F.col("labels")[i], F.lit(None).cast("double")
    groups = [(F.col(f"_{g}"), cluster, size) for g, ((run, cluster), size) in enumerate(sizes) if run == i]
    a = F.coalesce(nothing, *[F.when(own == c, total / (size - 1)) for total, c, size in groups if size > 1])
    b = F.least(nothing, nothing, *[F.when(own != c, total / size) for total, c, size in groups])
    defined = a.isNotNull() & b.isNotNull()
    widest = F.greatest(a, b)
    return F.struct(own.cast("int").alias("cluster"), F.when(defined, a).alias("a"), F.when(defined, b).alias("b"),
                    F.when(defined & (widest > 0), (b - a) / widest).otherwise(F.lit(0.0)).alias("silhouette"))


def silhouette_values(assigned: DataFrame, anchors: DataFrame | None = None,
                      block: int = SILHOUETTE_BLOCK) -> DataFrame:
    """Silhouette of each customer (or of each anchor customer) against all customers.

    Distances are summed per (customer, cluster) inside tasks; pairs are never
    emitted as rows.  a = mean distance to the rest of the own cluster, b = the
    smallest mean distance to another non-empty cluster.  ``anchors`` must be a
    sample of bounded size: every task holds it.
    """
    return _silhouettes(assigned, ["cluster"], anchors, block).select("customer_id", "s0.*")


def mean_silhouettes(assigned: DataFrame, labels: list[str]) -> list[float | None]:
    """Mean silhouette of each label column; None where fewer than two clusters have customers."""
    if not labels:
        return []
    several = assigned.agg(*[F.min(c) < F.max(c) for c in labels]).first()
    means = (_silhouettes(assigned, labels, None, SILHOUETTE_BLOCK)
             .agg(*[F.avg(f"s{i}.silhouette") for i in range(len(labels))]).first())
    return [mean if two else None for mean, two in zip(means, several)]


def approx_silhouette(assigned: DataFrame, error: float = 0.05, anchors: int = ANCHORS, seed: int = 42) -> DataFrame:
    """The mean silhouette, estimated from ever more anchor customers until it is sure enough.

    Anchors are drawn by hash, about ``anchors`` at a time, and each is scored
    against all customers. Sampling stops once the estimate is within ``error``
    of the true mean, relative to it, at 99.9 % confidence. If that takes more
    than ``MAX_DRAWS`` draws or half of the customers, all are scored, and the
    mean is exact.

    Returns ``silhouette_estimate``, ``anchor_count``, ``customer_count`` and
    ``error_bound``, the relative error reached.
    """
    assigned = cut_lineage(assigned)
    total = assigned.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(HASH_RANGE))
    width = max(1, HASH_RANGE * anchors // max(total, 1))
    n, mean, bound, sums, squares = 0, None, None, 0.0, 0.0
    for first in range(0, min(HASH_RANGE // 2, MAX_DRAWS * width), width):
        values = silhouette_values(assigned, assigned.where((draw >= first) & (draw < first + width)))
        row = values.agg(F.count("silhouette"), F.sum("silhouette"), F.sum(F.col("silhouette") ** 2)).first()
        n, sums, squares = n + row[0], sums + (row[1] or 0.0), squares + (row[2] or 0.0)
        if n > 1 and sums:
            mean = sums / n
            deviation = math.sqrt(max(squares / n - mean * mean, 0.0) * n / (n - 1) * (1 - n / total) / n)
            bound = CONFIDENCE_DEVIATIONS * deviation / abs(mean)
            if bound <= error:
                break
    else:
        n, bound = total, 0.0
        mean = silhouette_values(assigned).agg(F.avg("silhouette")).first()[0]
    return assigned.sparkSession.createDataFrame(
        [(mean, n, total, bound)],
        "silhouette_estimate double, anchor_count bigint, customer_count bigint, error_bound double")
