"""Approximate aggregates against exact ones over the same lines."""

from pyspark.sql import functions as F

from tillroll.plans import lines


def _close(got, want, share):
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= max(1, share * want[k]) for k in want)


def test_distinct_counts_are_within_five_percent(spark, small_dir):
    clean = lines.uncoded(spark, small_dir)
    got = {r[0]: r[1] for r in lines.approx_distinct_invoices_by_country(spark, small_dir).collect()}
    _close(got, {r[0]: r[1] for r in clean.groupBy("country").agg(F.countDistinct("invoice")).collect()}, 0.05)
    got = {(r[0], r[1]): r[2] for r in lines.approx_distinct_customers_by_month(spark, small_dir).collect()}
    exact = (clean.where("invoice_date is not null").groupBy(F.year("invoice_date"), "month")
             .agg(F.countDistinct("customer_id")))
    _close(got, {(r[0], r[1]): r[2] for r in exact.collect()}, 0.05)


def test_top_products_are_those_on_one_percent_of_lines(spark, small_dir):
    clean = lines.uncoded(spark, small_dir)
    total = clean.count()
    exact = {r[0]: float(r[1]) for r in clean.groupBy("description").count().collect() if r[1] >= 0.01 * total}
    assert exact and {r[0]: r[1] for r in lines.approx_top_products(spark, small_dir).collect()} == exact


def test_spend_quantiles_have_the_right_rank(spark, small_dir):
    spend = [r[0] for r in lines.customer_features(spark, small_dir).select("total_purchase").collect()]
    rows = lines.approx_spend_quantiles(spark, small_dir).collect()
    assert [r.p for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        rank = sum(v <= r.value for v in spend)
        assert r.value in spend and (r.p - 0.01) * len(spend) <= rank <= (r.p + 0.01) * len(spend) + 1
