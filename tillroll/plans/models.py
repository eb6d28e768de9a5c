"""Jobs of classification and segmentation over a dataset folder.

Each job cleans the raw lines, builds customer features, and materialises
them once in the checkpoint folder before the iterative or repeated work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import classify, customers, segment
from tillroll.operators.clean import country_dictionary
from tillroll.plans.lines import cleaned, uncoded
from tillroll.session import cut_lineage, new_run_folder
from tillroll.sources.sinks import json_records, write_json_lines, write_table

SWEEP_KS = tuple(range(2, 10))
# First moment of the later period in forecasts and segment comparisons.
PERIOD_CUTOFF = "2025-01-01 00:00:00"


def features_of_lines(clean: DataFrame) -> DataFrame:
    return cut_lineage(customers.customer_features(clean))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of_lines(cleaned(spark, data_dir))


# Classification ---------------------------------------------------------------

def split_of(feats: DataFrame, threshold: float = classify.DEFAULT_THRESHOLD) -> DataFrame:
    return cut_lineage(classify.train_test_split(feats, threshold))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_of(features(spark, data_dir))


def _nb(split: DataFrame):
    model = cut_lineage(classify.gaussian_nb_fit(split.where(~F.col("is_test"))))
    preds = classify.gaussian_nb_predict(split.where("is_test"), model.collect())
    return model, preds


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _nb(train_test_split(spark, data_dir))[0]


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _nb(train_test_split(spark, data_dir))[1]


def confusion_matrix_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.confusion_matrix(naive_bayes_predictions(spark, data_dir))


def evaluate_naive_bayes_split(spark: SparkSession, split: DataFrame) -> DataFrame:
    """Fit, predict and report; the confusion matrix is written beside the report."""
    _, preds = _nb(split)
    confusion = cut_lineage(classify.confusion_matrix(preds))
    report = classify.classification_report(confusion)
    folder = new_run_folder(spark, "evaluate_naive_bayes")
    write_table(confusion, f"{folder}/confusion_matrix")
    return write_table(report, f"{folder}/report")


def evaluate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_naive_bayes_split(spark, train_test_split(spark, data_dir))


def forecast_high_value(spark: SparkSession, data_dir: str, cutoff: str = PERIOD_CUTOFF) -> DataFrame:
    """Predict from each customer's history before ``cutoff`` whether it spends much afterwards.

    The classification report is written beside the predictions.
    """
    split = cut_lineage(classify.split_labelled(customers.spend_before_and_after(uncoded(spark, data_dir), cutoff)))
    _, predicted = _nb(split)
    folder = new_run_folder(spark, "forecast_high_value")
    table = write_table(split.where("is_test").drop("is_test").join(predicted.drop("label"), "customer_id")
                        .select("customer_id", "total_purchase", "invoice_count", "label", "prediction"),
                        f"{folder}/predictions")
    write_table(classify.classification_report(classify.confusion_matrix(table)), f"{folder}/report")
    return table


def _knn(split: DataFrame, k: int = 5) -> DataFrame:
    return classify.knn_predict(split.where(~F.col("is_test")), split.where("is_test"), k)


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _knn(train_test_split(spark, data_dir))


def confusion_matrix_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.confusion_matrix(knn_predictions(spark, data_dir))


def evaluate_knn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predict with k neighbours and report; the confusion matrix is written beside the report."""
    preds = _knn(train_test_split(spark, data_dir), k)
    confusion = cut_lineage(classify.confusion_matrix(preds))
    report = classify.classification_report(confusion)
    folder = new_run_folder(spark, "evaluate_knn")
    write_table(confusion, f"{folder}/confusion_matrix")
    return write_table(report, f"{folder}/report")


# Segmentation -----------------------------------------------------------------

def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.standardize(features(spark, data_dir))


def _fixed(spark: SparkSession, data_dir: str, k: int = segment.DEFAULT_K):
    feats = features(spark, data_dir)
    assigned, centers = segment.kmeans_fixed_start(segment.standardize(feats), k)
    return feats, assigned, centers


def fixed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, assigned, _ = _fixed(spark, data_dir)
    return segment.with_features(assigned, feats)


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_segments(spark, data_dir)


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, centers = _fixed(spark, data_dir)
    return segment.centers_table(spark, centers)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.cluster_profiles(fixed_segments(spark, data_dir))


def cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.cluster_scatter(fixed_segments(spark, data_dir))


def cluster_hour_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.cluster_box(fixed_segments(spark, data_dir), "most_active_hour")


def cluster_day_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.cluster_box(fixed_segments(spark, data_dir), "most_active_day")


def cluster_month_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.cluster_box(fixed_segments(spark, data_dir), "month_count")


def cluster_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment.cluster_country_counts(fixed_segments(spark, data_dir))


def cluster_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned(spark, data_dir)
    feats = features_of_lines(clean)
    assigned, _ = segment.kmeans_fixed_start(segment.standardize(feats))
    segments = segment.with_features(assigned, feats)
    return segment.cluster_top_countries(segments, country_dictionary(clean))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    _, assigned, _ = _fixed(spark, data_dir)
    return segment.silhouette_values(assigned)


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled mean silhouette; its error bound is written beside it."""
    _, assigned, _ = _fixed(spark, data_dir)
    estimate = write_table(segment.approx_silhouette(assigned), f"{new_run_folder(spark, 'approx_silhouette')}/estimate")
    return estimate.drop("error_bound")


SEGMENT_JSON_KEYS = {
    "Customer ID": "customer_id", "TotalPurchase": "total_purchase", "JumlahTransaksi": "invoice_count",
    "Country_Code": "country_code", "MostActiveHour": "most_active_hour",
    "MostActiveDay": "most_active_day", "MonthCount": "month_count", "Cluster": "cluster",
}


def segment_records(segments: DataFrame) -> DataFrame:
    record = json_records(segments, {k: F.col(v) for k, v in SEGMENT_JSON_KEYS.items()})
    return segments.select("customer_id", record.alias("record"))


def export_segments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON object per segmented customer and return the records."""
    records = segment_records(fixed_segments(spark, data_dir))
    write_json_lines(records, new_run_folder(spark, "segments_json"))
    return records


def segment_customers(spark: SparkSession, data_dir: str, k: int = segment.DEFAULT_K) -> DataFrame:
    """Seeded k-means on the standardized features: writes segments, centres and JSON records."""
    feats = features(spark, data_dir)
    assigned, centers = segment.kmeans_seeded(segment.standardize(feats), k)
    segments = segment.with_features(assigned, feats)
    folder = new_run_folder(spark, "segment_customers")
    table = write_table(segments, f"{folder}/segments")
    write_table(segment.centers_table(spark, centers), f"{folder}/centers")
    write_json_lines(segment_records(table), f"{folder}/records")
    return table


def segment_migration(spark: SparkSession, data_dir: str, cutoff: str = PERIOD_CUTOFF) -> DataFrame:
    """Each customer's segment before and after ``cutoff``, by the segments of the earlier period.

    Means, deviations and centres are written, and later customers are placed
    from those tables, as any further period can be.
    """
    dated = cut_lineage(cleaned(spark, data_dir).where("invoice_date is not null"))
    early = F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz")
    old, new = features_of_lines(dated.where(early)), features_of_lines(dated.where(~early))
    scale = segment.feature_scale(old)
    assigned, centers = segment.kmeans_fixed_start(segment.standardize(old, scale)) if old.count() else (None, [])
    folder = new_run_folder(spark, "segment_migration")
    scale_table = write_table(segment.scale_table(spark, scale), f"{folder}/scale")
    center_table = write_table(segment.centers_table(spark, centers), f"{folder}/centers")
    after = segment.place_customers(new, scale_table, center_table).withColumnRenamed("cluster", "new_cluster")
    if assigned is None:
        return after.select("customer_id", F.lit(None).cast("int").alias("old_cluster"), "new_cluster")
    before = assigned.select("customer_id", F.col("cluster").alias("old_cluster"))
    return before.join(after, "customer_id", "full").select("customer_id", "old_cluster", "new_cluster")


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette of the seeded segmentation for k = 2 to 9."""
    return segment.sweep(standardized_features(spark, data_dir), SWEEP_KS, seeded=True)


def k_sweep_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette of fixed-start k-means for k = 2 to 9."""
    return segment.sweep(standardized_features(spark, data_dir), SWEEP_KS)
