import duckdb
import pytest
from pyspark.sql import functions as F

from tests.fixtures import LINE_SCHEMA, golden
from tillroll import session
from tillroll.operators import clean, customers, trends
from tillroll.plans.lines import preprocess_dataset
from tillroll.schema import MissingColumnsError
from tillroll.session import work_root
from tillroll.sources.sinks import read_current


def test_golden_cleaning_keeps_expected_rows(spark):
    out = clean.clean_lines(golden(spark))
    assert sorted(r.row_order for r in out.collect()) == [1, 2, 4, 5, 7, 8, 14, 15, 16]
    codes = {r.country: r.country_code for r in out.select("country", "country_code").distinct().collect()}
    assert codes == {"Brazil": 0, "France": 1, "Norway": 2}
    bad_date = out.where("row_order = 8").first()
    assert bad_date.invoice_date is None and bad_date.hour is None and bad_date.day_of_week is None


def test_golden_customer_features(spark):
    feats = {r.customer_id: r for r in customers.customer_features(clean.clean_lines(golden(spark))).collect()}
    assert set(feats) == {1, 2, 3, 5}
    expect = {1: (45.0, 2, 2, 9, 4, 2), 2: (500.0, 1, 1, 11, 6, 1), 3: (600.0, 1, 0, 0, 0, 0),
              5: (60.0, 1, 2, 8, 1, 1)}
    for cid, values in expect.items():
        r = feats[cid]
        assert (r.total_purchase, r.invoice_count, r.country_code, r.most_active_hour,
                r.most_active_day, r.month_count) == values


def test_golden_trends(spark):
    lines = clean.clean_lines(golden(spark))
    assert [(r.country, r.invoice_count) for r in trends.top_countries(lines).orderBy("rank").collect()] == [
        ("France", 2), ("Norway", 2), ("Brazil", 1)]
    assert [(r.description, r.line_count) for r in trends.top_products(lines).orderBy("rank").collect()] == [
        ("VASE", 3), ("LAMP", 2), ("SAUCER", 2), ("TEA CUP", 2)]
    days = {r.day_of_week: r.line_count for r in trends.lines_by_weekday(lines).collect()}
    assert days == {"Monday": 3, "Tuesday": 2, "Wednesday": 0, "Thursday": 0, "Friday": 2,
                    "Saturday": 0, "Sunday": 1}
    assert {r.month: r.line_count for r in trends.lines_by_month(lines).collect()} == {1: 6, 2: 2}
    assert {r.hour: r.line_count for r in trends.lines_by_hour(lines).collect()} == {8: 3, 9: 2, 11: 1, 14: 2}


def test_quarantine_reasons_and_partition(spark):
    raw = golden(spark)
    reasons = {r.row_order: r.reason for r in clean.quarantine_lines(raw).collect()}
    assert reasons == {3: "duplicate", 6: "cancelled", 9: "missing_customer", 10: "missing_description",
                       11: "missing_country", 12: "bad_quantity", 13: "bad_price", 17: "bad_price"}
    kept = {r.row_order for r in clean.clean_lines(raw).collect()}
    assert kept.isdisjoint(reasons) and kept | set(reasons) == set(range(1, 18))
    summary = {r.reason: r.line_count for r in clean.rejection_summary(raw).collect()}
    assert len(summary) == 8 and sum(summary.values()) == 17 and summary["kept"] == 9


def test_missing_date_column_is_rejected_before_work(spark):
    raw = golden(spark).drop("invoice_date")
    with pytest.raises(MissingColumnsError):
        clean.clean_lines(raw)


def test_date_formats(spark):
    texts = ["2024-02-29 10:00:00", "2023-02-29 10:00:00", "1/2/2024 7:05", "12/31/2024 23:59",
             "13/1/2024 7:05", "2024-1-05 10:00:00", "45291.5", "", " 1/2/2024 7:05"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    from tillroll.functions.dates import parse_invoice_date
    got = [r.ts for r in df.select(parse_invoice_date(F.col("s")).alias("ts")).collect()]
    assert [g is not None for g in got] == [True, False, True, True, False, False, False, False, False]
    assert str(got[2]) == "2024-01-02 07:05:00"


def test_late_lines_block_boundaries_match_a_running_maximum(spark):
    # made-up positions and dates for the test: a far-future date early on makes later lines late
    rows = [(i, f"{i}", "2024-01-01 10:00:00" if i != 3 else "2024-03-01 10:00:00") for i in range(1, 40)]
    df = spark.createDataFrame(rows, "row_order bigint, invoice string, invoice_date string")
    late = clean.late_lines(df, rows_per_block=5)
    assert sorted(r.row_order for r in late.collect()) == list(range(4, 40))


ORACLE_QUERIES = ["CLEAN_LINES_SQL", "QUARANTINE_LINES_SQL", "REJECTION_SUMMARY_SQL", "DATE_PARSE_FAILURES_SQL",
                  "DUPLICATE_LINE_GROUPS_SQL", "LATE_LINES_SQL", "COUNTRY_CODES_SQL"]


@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_quality_reports_match_reference_sql(spark, small_dir, name):
    from tests.oracle import assert_same
    raw = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    fn = {"CLEAN_LINES_SQL": clean.clean_lines, "QUARANTINE_LINES_SQL":
          lambda r: clean.quarantine_lines(r).select("row_order", "reason"),
          "REJECTION_SUMMARY_SQL": clean.rejection_summary, "DATE_PARSE_FAILURES_SQL": clean.date_parse_failures,
          "DUPLICATE_LINE_GROUPS_SQL": clean.duplicate_line_groups, "LATE_LINES_SQL": clean.late_lines,
          "COUNTRY_CODES_SQL": lambda r: clean.country_dictionary(clean.clean_lines(r))}[name]
    assert_same(fn(raw), small_dir, getattr(clean, name))


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    a = customers.customer_features(clean.clean_lines(raw)).orderBy("customer_id").collect()
    b = customers.customer_features(clean.clean_lines(raw.repartition(13))).orderBy("customer_id").collect()
    assert a == b


def test_catalog_and_countries_without_invoices(spark):
    rows = clean.clean_lines(golden(spark)).where("country <> 'Brazil' or invoice is null")
    no_invoice = rows.withColumn("invoice", F.when(F.col("country") != "France", F.col("invoice")))
    countries = {r.country: r.invoice_count for r in trends.trend_tables(no_invoice)["country"].collect()}
    assert countries == {"Norway": 2, "France": 0}
    assert {r.description for r in trends.product_catalog(rows).collect()} == {"TEA CUP", "SAUCER", "LAMP", "VASE"}


def test_preprocess_dataset_replaces_the_current_dataset(spark, scratch):
    raw = golden(spark)
    for rows in (raw, raw.where("row_order <= 8")):
        folder = f"{scratch}/export-{rows.count()}"
        rows.write.parquet(f"{folder}/invoice_lines.parquet")
        counts = {r.table: r.row_count for r in preprocess_dataset(spark, folder).collect()}
    assert counts == {"clean_lines": 6, "customer_features": 3}
    current = read_current(spark, f"{work_root(spark)}/dataset", "clean_lines")
    assert sorted(r.row_order for r in current.collect()) == [1, 2, 4, 5, 7, 8]


def test_lines_without_repeats_are_grouped_by_invoice_and_product_in_place(spark, capsys):
    kept = clean.drop_repeats(golden(spark))
    assert kept.count() == 16
    kept.groupBy("invoice", "description").count().explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_positions_are_gathered_for_repeated_lines_only(spark, capsys):
    groups = clean.duplicate_line_groups(golden(spark).union(golden(spark).where("row_order in (3, 14, 17)").selectExpr(
        "row_order + 100 as row_order", "* except (row_order)")))
    assert sorted(map(tuple, groups.collect())) == [(2, 3, [2, 3, 103]), (14, 2, [14, 114]), (17, 2, [17, 117])]
    groups.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_larger_tables_are_shuffled_in_more_parts(spark):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(setting, None)
    try:
        session.fit_shuffles(spark, 420_000_000)
        parts = int(spark.conf.get(setting))
        session.fit_shuffles(spark, 10)
        assert int(spark.conf.get(setting)) == parts and 420_000_000 / parts <= session.ROWS_PER_PART
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
