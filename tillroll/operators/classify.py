"""High-value customer classifiers: labelling, split, Gaussian naive Bayes, k-NN, metrics.

Both models use the unscaled features spend and invoice count.  Fitted
models are a handful of numbers per class, so predictions are computed as
column expressions with the model's numbers inlined; no join is needed.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import ordered_positions
from tillroll.session import cut_lineage

DEFAULT_THRESHOLD = 500.0
DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.2
FEATURE_PAIR = ("total_purchase", "invoice_count")
# Ranges in which the neighbour search sorts its points; each is sorted by one task, which can spill.
SORT_RANGES = 1024

MODEL_SCHEMA = ("label int, count bigint, prior double, mean_total_purchase double, "
                "var_total_purchase double, mean_invoice_count double, var_invoice_count double")
REPORT_SCHEMA = "class string, precision double, recall double, f1 double, support bigint"


def label_high_value(features: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return features.withColumn("label", F.when(F.col("total_purchase") > threshold, 1).otherwise(0))


def test_size(n: int, fraction: float = DEFAULT_TEST_FRACTION) -> int:
    return math.ceil(Fraction(str(fraction)) * n)


def train_test_split(features: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     seed: int = DEFAULT_SEED, fraction: float = DEFAULT_TEST_FRACTION) -> DataFrame:
    """Label customers by their spend and split them (see ``split_labelled``)."""
    return split_labelled(label_high_value(features, threshold), seed, fraction)


def split_labelled(labelled: DataFrame, seed: int = DEFAULT_SEED, fraction: float = DEFAULT_TEST_FRACTION) -> DataFrame:
    """Mark the first ceil(fraction * n) customers by MD5 of 'seed:id' as the test set.

    The order position is computed in hash-prefix buckets (uniform in size),
    so no task ranks more than its bucket.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer_id").cast("string")))
    keyed = labelled.withColumn("_digest", digest)
    n = keyed.count()
    cut = test_size(n, fraction)
    placed = ordered_positions(keyed, [F.col("_digest"), F.col("customer_id")],
                               F.substring("_digest", 1, 4), "_pos")
    return placed.select("customer_id", "total_purchase", "invoice_count", "label",
                         (F.col("_pos") < cut).alias("is_test"))


def gaussian_nb_fit(train: DataFrame, features=FEATURE_PAIR) -> DataFrame:
    """Per-label count, prior, mean and population variance (plus 1e-9 x the largest variance)."""
    x = [F.col(f).cast("double") for f in features]
    overall = train.agg(*[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(x)]).first()
    eps = 1e-9 * max((overall[i] or 0.0) for i in range(len(features))) if overall else 0.0
    total = train.count()
    aggs = [F.count(F.lit(1)).alias("count")]
    for f, c in zip(features, x):
        aggs += [F.avg(c).alias(f"mean_{f}"), (F.var_pop(c) + F.lit(eps)).alias(f"var_{f}")]
    fitted = train.groupBy(F.col("label").cast("int").alias("label")).agg(*aggs)
    cols = ["label", "count", (F.col("count") / F.lit(float(max(total, 1)))).alias("prior")]
    for f in features:
        cols += [f"mean_{f}", f"var_{f}"]
    return fitted.select(*cols)


def gaussian_nb_predict(test: DataFrame, model_rows: list, features=FEATURE_PAIR) -> DataFrame:
    """Label with the largest log prior plus log densities; the lowest label on a tie."""
    if not model_rows:
        return test.select("customer_id", "label", F.lit(None).cast("int").alias("prediction"))
    scored = []
    for row in model_rows:
        score = F.lit(math.log(row["prior"]))
        for f in features:
            var = row[f"var_{f}"]
            if not var:  # every training row has the same value, which tells no label from another
                continue
            diff = F.col(f).cast("double") - F.lit(row[f"mean_{f}"])
            score = score + F.lit(-0.5 * math.log(2 * math.pi * var)) - diff * diff / F.lit(2 * var)
        scored.append(F.struct(score.alias("s"), F.lit(-row["label"]).alias("neg")))
    best = F.greatest(*scored) if len(scored) > 1 else scored[0]
    return test.select("customer_id", F.col("label").cast("int").alias("label"),
                       (-best["neg"]).cast("int").alias("prediction"))


def _distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))


def knn_predict(train: DataFrame, test: DataFrame, k: int = 5, per_band: int = 64,
                features=FEATURE_PAIR) -> DataFrame:
    """Vote of the ``k`` nearest training rows (distance, then smaller id); the lowest label on a tie.

    Exact search without comparing every pair: all points are sorted by the
    first feature and cut into bands of ``per_band`` points, so a band never
    grows with the data; a test point compares against the bands around its
    own and accepts the result once its k-th distance is below the distance
    to the nearest band left out.  Points not yet proven are searched again
    with a band window more than twice as wide.  Training points sharing a
    location are reduced to their k smallest ids first, so a crowded location
    cannot overload one task.
    """
    fx, fy = features
    tr = train.select(F.col("customer_id").alias("t_id"), F.col("label").alias("t_label"),
                      F.col(fx).cast("double").alias("tx"), F.col(fy).cast("double").alias("ty"))
    at_location = Window.partitionBy("tx", "ty").orderBy("t_id")
    tr = tr.withColumn("_r", F.row_number().over(at_location)).where(F.col("_r") <= k).drop("_r")
    tr = cut_lineage(tr)
    n_train = tr.count()
    queries = test.select(F.col("customer_id").alias("q_id"), F.col("label").alias("q_label"),
                          F.col(fx).cast("double").alias("qx"), F.col(fy).cast("double").alias("qy"))
    if n_train == 0:
        return queries.select(F.col("q_id").alias("customer_id"), F.col("q_label").cast("int").alias("label"),
                              F.lit(None).cast("int").alias("prediction"))
    points = tr.select("t_id", "t_label", "tx", "ty", F.lit(False).alias("is_query")).union(
        queries.select("q_id", "q_label", "qx", "qy", F.lit(True)))
    ranges = min(n_train // per_band, SORT_RANGES)
    edges = tr.agg(F.percentile_approx("tx", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] if ranges > 1 else []
    splits = [-math.inf, *sorted(set(edges)), math.inf]
    if len(splits) > 2:
        points = Bucketizer(splits=splits, inputCol="tx", outputCol="_range", handleInvalid="keep").transform(points)
    else:
        points = points.withColumn("_range", F.lit(0.0))
    order = [F.col("tx"), F.col("is_query"), F.col("t_id")]
    placed = cut_lineage(ordered_positions(points, order, F.col("_range"))
                         .withColumn("t_band", F.floor(F.col("position") / per_band)).drop("_range", "position"))
    tr_b = placed.where("not is_query").drop("is_query")
    pending = placed.where("is_query").toDF("q_id", "q_label", "qx", "qy", "is_query", "q_band").drop("is_query")
    band_edges = cut_lineage(placed.groupBy("t_band").agg(F.min("tx").alias("b_first"), F.max("tx").alias("b_last")))
    nb = band_edges.count()
    need = min(k, n_train)
    done = None
    radius_bands = 1
    while True:
        lo = F.greatest(F.col("q_band") - radius_bands, F.lit(0))
        hi = F.least(F.col("q_band") + radius_bands, F.lit(nb - 1))
        searched = pending.withColumn("t_band", F.explode(F.sequence(lo, hi)))
        cand = searched.join(tr_b, "t_band").withColumn("d", _distance(F.col("qx"), F.col("qy"),
                                                                        F.col("tx"), F.col("ty")))
        order = Window.partitionBy("q_id").orderBy("d", "t_id")
        top = cand.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= need)
        covers_all = (lo == 0) & (hi == nb - 1)
        summary = (top.groupBy("q_id", "q_label", "qx", "qy", "q_band")
                   .agg(F.count(F.lit(1)).alias("_found"), F.max("d").alias("_kth"),
                        F.mode("t_label", True).alias("prediction"), F.min(covers_all).alias("_all"),
                        F.min(lo).alias("_lo"), F.max(hi).alias("_hi")))
        # The nearest points left out end the band below the window and begin the band above it.
        summary = (summary
                   .join(band_edges.select((F.col("t_band") + 1).alias("_lo"), "b_last"), "_lo", "left")
                   .join(band_edges.select((F.col("t_band") - 1).alias("_hi"), "b_first"), "_hi", "left")
                   .withColumn("_reach", F.least(F.col("qx") - F.col("b_last"), F.col("b_first") - F.col("qx"))))
        summary = cut_lineage(summary.withColumn(
            "_proven", F.col("_all") | ((F.col("_found") >= need) & (F.col("_kth") < F.col("_reach")))))
        proven = summary.where("_proven").select("q_id", "q_label", "prediction")
        done = proven if done is None else done.unionByName(proven)
        pending = cut_lineage(summary.where(~F.col("_proven")).select("q_id", "q_label", "qx", "qy", "q_band"))
        if pending.count() == 0:
            break
        radius_bands = radius_bands * 2 + 1
    return done.select(F.col("q_id").alias("customer_id"), F.col("q_label").cast("int").alias("label"),
                       F.col("prediction").cast("int").alias("prediction"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Counts per (label, prediction) over L x L, L = labels seen as either; zero cells included."""
    spark = predictions.sparkSession
    counts = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
    labels = sorted({r[0] for r in counts.select(F.explode(F.array("label", "prediction"))).distinct()
                     .where(F.col("col").isNotNull()).collect()})
    grid = spark.createDataFrame([(a, b) for a in labels for b in labels], "label int, prediction int")
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label, then accuracy, macro and weighted averages."""
    spark = confusion.sparkSession
    cells = [(r["label"], r["prediction"], r["count"]) for r in confusion.collect()]
    labels = sorted({a for a, _, _ in cells})
    total = sum(c for _, _, c in cells)
    rows = []
    per_class = []
    for c in labels:
        tp = sum(n for a, p, n in cells if a == c and p == c)
        predicted = sum(n for _, p, n in cells if p == c)
        actual = sum(n for a, _, n in cells if a == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / actual if actual else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        per_class.append((precision, recall, f1, actual))
        rows.append((str(c), precision, recall, f1, actual))
    correct = sum(n for a, p, n in cells if a == p)
    rows.append(("accuracy", None, None, correct / total if total else 0.0, total))
    m = len(per_class)
    if m:
        rows.append(("macro avg", sum(x[0] for x in per_class) / m, sum(x[1] for x in per_class) / m,
                     sum(x[2] for x in per_class) / m, total))
        w = total or 1
        rows.append(("weighted avg", sum(x[0] * x[3] for x in per_class) / w,
                     sum(x[1] * x[3] for x in per_class) / w, sum(x[2] * x[3] for x in per_class) / w, total))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
