"""Backtests, forecasts, segment moves and running spend, on small tables made up for the tests."""

import random

from tillroll.operators import backtest, basket, customers, segment
from tillroll.plans import baskets as basket_jobs
from tillroll.plans import lines as line_jobs
from tillroll.plans import models
from tests.oracle import assert_same

RULES = [(["SAUCER"], ["TEA CUP"], 0.4, 1.0, 2.5), (["TEA CUP"], ["SAUCER", "SPOON"], 0.4, 1.0, 2.5),
         (["SAUCER", "TEA CUP"], ["SPOON"], 0.2, 0.9, 3.0), (["CUP, RED"], ["LAMP"], 0.2, 0.6, 2.0),
         (["LAMP"], ["CUP, RED", "VASE"], 0.2, 0.7, 3.0), (["VASE"], ["LAMP"], 0.2, 0.8, 2.0),
         (["SPOON"], ["TEA CUP"], 0.1, 0.6, 2.6), (["TEA"], ["TEA CUP"], 0.1, 0.6, 2.6)]
RULE_SCHEMA = "antecedent array<string>, consequent array<string>, support double, confidence double, lift double"


def test_later_baskets_are_the_last_fifth(spark):
    clean = spark.sql("""select cast(id as string) invoice, timestamp_ntz'2024-01-01' + make_dt_interval(int(id div 2)) invoice_date
                         from range(11)""")
    table = spark.sql("select cast(id as string) invoice, array('A') items from range(12)")
    later = {r.invoice for r in backtest.split_baskets(table, clean).where("is_later").collect()}
    assert later == {"8", "9", "10"}


def test_support_sweep_agrees_with_separate_runs(spark):
    rng = random.Random(4)
    rows = [(str(i), sorted({rng.choice("ABCDE") for _ in range(4)})) for i in range(200)]
    table = spark.createDataFrame(rows, "invoice string, items array<string>")
    supports = (0.05, 0.2, 0.4, 1.0)
    got = {r.min_support: tuple(r)[1:] for r in basket.support_sweep(table, supports).collect()}
    for s in supports:
        sets = basket.frequent_itemsets(table, s)[0].collect()
        rules = basket.rules_of_baskets(table, s).count()
        assert got[s] == (len(sets), max((len(r["items"]) for r in sets), default=0), rules)


def test_only_earlier_lines_are_known_to_a_forecast(spark):
    clean = spark.createDataFrame(
        [(1, "a", "2024-05-01", 10.0), (1, "a", "2024-05-02", 5.0), (1, "b", "2025-01-01", 500.5), (2, "c", "2025-02-01", 900.0),
         (3, None, "2024-12-31", 700.0), (3, "d", "2025-03-01", 500.0), (4, "e", None, 1.0)],
        "customer_id bigint, invoice string, d string, line_total double").selectExpr("*", "cast(d as timestamp_ntz) invoice_date")
    got = {tuple(r) for r in customers.spend_before_and_after(clean, "2025-01-01").collect()}
    assert got == {(1, 15.0, 1, 1), (3, 700.0, 0, 0)}


def test_customers_are_placed_in_stored_segments(spark):
    schema = ("customer_id bigint, total_purchase double, invoice_count bigint, country_code int, most_active_hour int, "
              "most_active_day int, month_count bigint")
    old = spark.createDataFrame([(i, float(i % 3 * 100), 1 + i % 3, 0, 9, 1, 1) for i in range(30)], schema)
    scale = segment.feature_scale(old)
    assigned, centers = segment.kmeans_fixed_start(segment.standardize(old, scale))
    placed = segment.place_customers(old, segment.scale_table(spark, scale), segment.centers_table(spark, centers))
    assert {tuple(r) for r in placed.collect()} == {(r.customer_id, r.cluster) for r in assigned.collect()}
    assert {r.cluster for r in placed.collect()} == {0, 1, 2}


def test_running_spend_matches_reference_sql(spark, small_dir):
    assert_same(line_jobs.customer_lifetime_value(spark, small_dir), small_dir, customers.LIFETIME_VALUE_SQL)


def test_forecast_and_migration_over_the_tables(spark, small_dir):
    forecast = models.forecast_high_value(spark, small_dir).collect()
    assert forecast and {r.prediction for r in forecast} <= {0, 1}
    moves = models.segment_migration(spark, small_dir).collect()
    assert len({r.customer_id for r in moves}) == len(moves) == line_jobs.customer_features(spark, small_dir).count()


def test_rules_are_mined_once_for_the_same_lines(spark, scratch):
    rows = [(n, str(n // 2), "S", "AB"[n % 2] + str(n % 4 // 2), 1, "2024-01-01 10:00:00", 1.0, n % 3, "X") for n in range(40)]
    lines = spark.createDataFrame(rows, "row_order long, invoice string, stock_code string, description string, quantity long, "
                                        "invoice_date string, price double, customer_id long, country string")
    lines.write.parquet(f"{scratch}/invoice_lines.parquet")
    first, again = (basket_jobs.stored_rules(spark, scratch) for _ in range(2))
    assert first.inputFiles() == again.inputFiles() and first.count() == 4
    got = basket_jobs.recommend_for_customers(spark, scratch)
    assert got.count() == 0  # every customer holds all four products
    # Purchases are gathered once, not read from the lines again by each later step.
    assert not any("invoice_lines" in file for file in got.inputFiles())
