from pyspark.sql import functions as F
from tests.oracle import assert_same
from tillroll.operators import returning
from tillroll.plans import history
from tillroll.plans.lines import uncoded


def test_cohorts_equal_reference_sql(spark, small_dir):
    assert_same(history.cohort_retention(spark, small_dir), small_dir, returning.COHORT_RETENTION_SQL)


def test_next_purchases_equal_reference_sql(spark, small_dir):
    assert_same(history.next_purchase_rules(spark, small_dir), small_dir, returning.NEXT_PURCHASE_RULES_SQL)


def test_a_next_purchase_is_strictly_later(spark):
    lines = spark.createDataFrame(
        [(1, "TEA", "2024-01-01 10:00:00"), (1, "CUP", "2024-01-01 10:00:00"), (1, "CUP", "2024-02-01 10:00:00"),
         (2, "TEA", "2024-01-01 10:00:00"), (2, "CUP", "2024-01-01 10:00:00"), (3, "LAMP", None), (4, "VASE", "2024-01-05 10:00:00")],
        "customer_id bigint, description string, d string").withColumn("invoice_date", F.col("d").cast("timestamp_ntz"))
    rules = returning.next_purchase_rules(lines, min_support=0.1, min_confidence=0.4, min_lift=0.5).collect()
    assert [(r["product"], r.next_product, r.customer_count, r.confidence) for r in rules] == [("TEA", "CUP", 1, 0.5)]


def _exact(clean):
    """Distinct customers and invoices over twelve months, by comparing every month with every line."""
    dated = (clean.where("invoice_date is not null")
             .withColumn("m", F.year("invoice_date") * 12 + F.month("invoice_date") - 1))
    ends = dated.select(F.col("m").alias("end"), F.col("country").alias("c")).distinct()
    rows = (ends.join(dated, (F.col("c") == F.col("country")) & F.col("m").between(F.col("end") - 11, F.col("end")))
            .groupBy("end", "c").agg(F.countDistinct("customer_id"), F.countDistinct("invoice")).collect())
    return {(r[0] // 12, r[0] % 12 + 1, r[1]): (r[2], r[3]) for r in rows}


def _check(spark, folder):
    got = {tuple(r[:3]): tuple(r[3:]) for r in history.trailing_year_by_country(spark, folder).collect()}
    want = _exact(uncoded(spark, folder))
    assert set(got) == set(want)
    assert all(abs(g - w) <= 0.05 * w for k in want for g, w in zip(got[k], want[k]))
