import json

import numpy as np
from pyspark.sql import functions as F

from tillroll.operators import segment
from tillroll.plans.models import k_sweep_fixed_start, segment_records, standardized_features
from tillroll.schema import FEATURES


def _z(spark, xs, clusters=None):
    rows = []
    for i, x in enumerate(xs):
        rows.append((i + 1, float(x), 0.0, 0.0, 0.0, 0.0, 0.0) + ((clusters[i],) if clusters else ()))
    schema = "customer_id bigint, " + ", ".join(f"{c} double" for c in segment.Z_COLUMNS)
    return spark.createDataFrame(rows, schema + (", cluster int" if clusters else ""))


def test_standardize_population_sd_and_constant_columns(spark):
    feats = spark.createDataFrame([(i + 1, float(x), 1, 2, 3, 4, 5) for i, x in enumerate([0, 1, 4, 6])],
                                  "customer_id bigint, " + ", ".join(
                                      f"{f} {'double' if f == 'total_purchase' else 'bigint'}" for f in FEATURES))
    z = segment.standardize(feats).orderBy("customer_id").collect()
    assert np.allclose([r.z_total_purchase for r in z], [-1.153113, -0.733799, 0.524142, 1.362770], atol=1e-6)
    assert all(r.z_invoice_count == 0.0 for r in z)


def test_silhouette_four_points(spark):
    assigned = _z(spark, [0, 1, 4, 6], [0, 0, 1, 1])
    values = segment.silhouette_values(assigned, block=2)
    mean = values.agg(F.avg("silhouette")).first()[0]
    assert abs(mean - 0.653734) < 1e-6
    assert abs(segment.inertia(assigned, [[0.5] + [0.0] * 5, [5.0] + [0.0] * 5]) - 2.5) < 1e-12


def test_silhouette_matches_numpy_on_random_points(spark):
    rng = np.random.default_rng(0)
    pts = rng.normal(size=(50, 6))
    labels = rng.integers(0, 3, size=50)
    labels[0] = 2
    rows = [(i + 1, *map(float, p), int(c)) for i, (p, c) in enumerate(zip(pts, labels))]
    schema = "customer_id bigint, " + ", ".join(f"{c} double" for c in segment.Z_COLUMNS) + ", cluster int"
    got = {r.customer_id: r.silhouette for r in segment.silhouette_values(spark.createDataFrame(rows, schema),
                                                                           block=16).collect()}
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    for i in range(50):
        own = labels == labels[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        assert abs(got[i + 1] - (b - a) / max(a, b)) < 1e-9


def test_fixed_start_kmeans_matches_numpy_lloyd(spark):
    rng = np.random.default_rng(1)
    pts = np.vstack([rng.normal(loc, 0.5, size=(30, 6)) for loc in (0, 3, 6)])
    rows = [(i + 1, *map(float, p)) for i, p in enumerate(pts)]
    z = spark.createDataFrame(rows, "customer_id bigint, " + ", ".join(f"{c} double" for c in segment.Z_COLUMNS))
    assigned, centers = segment.kmeans_fixed_start(z, 3)
    c = pts[:3].copy()
    prev = None
    for _ in range(300):
        lab = np.argmin(((pts[:, None] - c[None]) ** 2).sum(-1), axis=1)
        if prev is not None and (lab == prev).all():
            break
        c = np.array([pts[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(3)])
        prev = lab
    got = np.array([r.cluster for r in assigned.orderBy("customer_id").collect()])
    assert (got == lab).all()
    assert np.allclose(np.array(centers), c)


def test_seeded_kmeans_is_a_converged_partition(spark):
    rng = np.random.default_rng(2)
    pts = rng.normal(size=(80, 6))
    z = spark.createDataFrame([(i + 1, *map(float, p)) for i, p in enumerate(pts)],
                              "customer_id bigint, " + ", ".join(f"{c} double" for c in segment.Z_COLUMNS))
    assigned, _ = segment.kmeans_seeded(z, 4)
    lab = np.array([r.cluster for r in assigned.orderBy("customer_id").collect()])
    assert set(lab) == {0, 1, 2, 3}
    means = np.array([pts[lab == j].mean(0) for j in range(4)])
    dist = ((pts[:, None] - means[None]) ** 2).sum(-1)
    assert (dist[np.arange(80), lab] <= dist.min(axis=1) + 1e-9).all()


def test_box_statistics(spark):
    seg = spark.createDataFrame([(i, 0, v) for i, v in enumerate([1, 2, 3, 4, 5, 100])],
                                "customer_id bigint, cluster int, most_active_hour int")
    r = segment.cluster_box(seg, "most_active_hour").first()
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 4.75)
    assert (r.lower_whisker, r.upper_whisker, r.outlier_count, r.n) == (1.0, 5.0, 1, 6)


def test_sampled_silhouette_is_close_to_the_exact_one(spark):
    rng = np.random.default_rng(3)
    labels = np.arange(1500) % 3
    pts = rng.normal(size=(1500, 6)) + 2 * labels[:, None]
    assigned = spark.createDataFrame([(i, *map(float, p), int(c)) for i, (p, c) in enumerate(zip(pts, labels))],
                                     "customer_id bigint, " + ", ".join(f"{c} double" for c in segment.Z_COLUMNS)
                                     + ", cluster int")
    exact = segment.silhouette_values(assigned, block=600).agg(F.avg("silhouette")).first()[0]
    every = segment.approx_silhouette(assigned, anchors=1500).first()
    assert every.anchor_count == every.customer_count == 1500 and abs(every.silhouette_estimate - exact) < 1e-9
    sampled = segment.approx_silhouette(assigned, anchors=700).first()
    assert 0 < sampled.anchor_count < 1500 and abs(sampled.silhouette_estimate - exact) <= 0.05 * exact


def test_mean_silhouettes_of_several_labellings(spark):
    one = _z(spark, [0, 1, 4, 6], [0, 0, 1, 1])
    both = one.withColumn("single", F.lit(0)).withColumn("split", F.when(F.col("customer_id") == 1, 0).otherwise(1))
    means = segment.mean_silhouettes(both, ["cluster", "single", "split"])
    split = segment.silhouette_values(both.drop("cluster").withColumnRenamed("split", "cluster"))
    assert abs(means[0] - 0.653734) < 1e-6 and means[1] is None
    assert abs(means[2] - split.agg(F.avg("silhouette")).first()[0]) < 1e-12
    assert split.where("cluster = 0").first()["silhouette"] == 0.0


def test_segment_reports(spark):
    """Three customers in two segments, with reports worked out by hand."""
    segments = spark.createDataFrame(
        [(1, 10.0, 1, 5, 9, 0, 1, 0), (2, 30.0, 3, 5, 11, 2, 3, 0), (3, 7.0, 2, 4, 8, 6, 1, 1)],
        "customer_id bigint, total_purchase double, invoice_count bigint, country_code int, most_active_hour int, "
        "most_active_day int, month_count bigint, cluster int")
    profile = {r.cluster: r for r in segment.cluster_profiles(segments).collect()}
    assert (profile[0].customer_count, profile[0].avg_total_purchase, profile[0].avg_most_active_hour,
            profile[0].avg_month_count, profile[1].avg_invoice_count) == (2, 20.0, 10.0, 2.0, 2.0)
    assert {tuple(r) for r in segment.cluster_scatter(segments).collect()} == {(1, 10.0, 1, 0), (2, 30.0, 3, 0), (3, 7.0, 2, 1)}
    assert {tuple(r) for r in segment.cluster_country_counts(segments).collect()} == {(0, 5, 2), (1, 4, 1)}
    names = spark.createDataFrame([(4, "France", 9), (5, "Norway", 9)], "country_code int, country string, line_count bigint")
    assert {tuple(r) for r in segment.cluster_top_countries(segments, names).collect()} == {
        (0, 1, 5, "Norway", 2), (1, 1, 4, "France", 1)}
    record = json.loads(segment_records(segments).where("customer_id = 3").first()["record"])
    assert record == {"Customer ID": 3, "TotalPurchase": 7.0, "JumlahTransaksi": 2, "Country_Code": 4,
                      "MostActiveHour": 8, "MostActiveDay": 6, "MonthCount": 1, "Cluster": 1}


def test_sweep_has_a_row_per_k(spark, small_dir):
    rows = {r.k: r for r in k_sweep_fixed_start(spark, small_dir).collect()}
    assert sorted(rows) == list(range(2, 10))
    assigned, centers = segment.kmeans_fixed_start(standardized_features(spark, small_dir), 4)
    assert abs(rows[4].inertia - segment.inertia(assigned, centers)) < 1e-6
    assert abs(rows[4].silhouette - segment.silhouette_values(assigned).agg(F.avg("silhouette")).first()[0]) < 1e-9
