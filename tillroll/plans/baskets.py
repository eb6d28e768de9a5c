"""Jobs of basket mining and recommendation over a dataset folder.

Rules are mined once per state of the invoice lines and stored in the shared
work folder; every job that answers requests reads them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import backtest, basket, closed, recommend
from tillroll.plans.lines import passing_lines, raw_lines, uncoded
from tillroll.session import cut_lineage, new_run_folder, work_root
from tillroll.sources.sinks import current_version, publish_dataset, read_current, write_json_lines, write_table
from tillroll.sources.tables import read_requests

SWEEP_SUPPORTS = (0.015, 0.02, 0.03, 0.05)


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.baskets(uncoded(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = basket.DEFAULT_MIN_SUPPORT) -> DataFrame:
    return basket.frequent_itemsets(baskets(spark, data_dir), min_support)[0]


def closed_itemsets(spark: SparkSession, data_dir: str, min_support: float = basket.DEFAULT_MIN_SUPPORT) -> DataFrame:
    """The itemsets from which all frequent ones and their counts follow."""
    return closed.closed_itemsets(baskets(spark, data_dir), min_support)


def association_rules(spark: SparkSession, data_dir: str, max_len: int | None = None,
                      min_support: float = basket.DEFAULT_MIN_SUPPORT) -> DataFrame:
    """All rules with a lift of at least one; ``max_len`` limits the items on both sides together."""
    sets, n = basket.frequent_itemsets(baskets(spark, data_dir), min_support)
    return basket.association_rules(cut_lineage(sets if max_len is None else sets.where(F.size("items") <= max_len)), n)


def support_sweep(spark: SparkSession, data_dir: str, supports: tuple[float, ...] = SWEEP_SUPPORTS) -> DataFrame:
    """How many itemsets and strong rules each minimum support would give."""
    return basket.support_sweep(baskets(spark, data_dir), supports)


def rules_root(lines: DataFrame, *thresholds: float) -> str:
    """Where the rules of exactly these lines and thresholds are stored, whatever the order of the lines."""
    # Digests are added up in three parts of at most 22 bits, whose sums fit a bigint for any number of lines.
    parts = [F.shiftright("digest", 42), F.shiftright("digest", 21).bitwiseAND(0x1FFFFF), F.col("digest").bitwiseAND(0x1FFFFF)]
    row = lines.select(F.xxhash64(*lines.columns).alias("digest")).agg(F.count(F.lit(1)), *map(F.sum, parts)).first()
    return f"{work_root(lines.sparkSession)}/rules/" + "_".join(str(part or 0) for part in (*row, *thresholds))


def mine_rules(spark: SparkSession, data_dir: str, min_support: float = basket.DEFAULT_MIN_SUPPORT,
               min_confidence: float = basket.DEFAULT_MIN_CONFIDENCE, min_lift: float = basket.DEFAULT_MIN_LIFT) -> DataFrame:
    """Mine strong rules from clean lines and store them as the current rules of these lines."""
    root = rules_root(raw_lines(spark, data_dir), min_support, min_confidence, min_lift)
    rules = basket.rules_of_baskets(baskets(spark, data_dir), min_support, min_confidence, min_lift)
    return spark.read.parquet(publish_dataset(spark, root, {"rules": rules})["rules"])


def stored_rules(spark: SparkSession, data_dir: str, min_support: float = basket.DEFAULT_MIN_SUPPORT,
                 min_confidence: float = basket.DEFAULT_MIN_CONFIDENCE, min_lift: float = basket.DEFAULT_MIN_LIFT) -> DataFrame:
    """The stored rules of these lines; mines them if there are none yet."""
    root = rules_root(raw_lines(spark, data_dir), min_support, min_confidence, min_lift)
    if current_version(spark, root) is None:
        return mine_rules(spark, data_dir, min_support, min_confidence, min_lift)
    return read_current(spark, root, "rules")


def mine_rules_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong rules mined from the raw lines, before any cleaning."""
    return basket.mine_rules(raw_lines(spark, data_dir))


def export_rules_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strong rules as JSON lines and return the records."""
    records = basket.rule_records(stored_rules(spark, data_dir))
    folder = new_run_folder(spark, "rules_json")
    write_json_lines(records, folder)
    return records


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.match_rules(read_requests(spark, data_dir), stored_rules(spark, data_dir))


def match_rules_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rules each request matches, to find requests that the rules cannot serve."""
    return recommend.match_summary(read_requests(spark, data_dir), stored_rules(spark, data_dir))


def _recommend(spark: SparkSession, data_dir: str, regex: bool) -> DataFrame:
    requests = read_requests(spark, data_dir)
    folder = new_run_folder(spark, "recommendations")
    write_table(recommend.rejected_requests(requests), f"{folder}/rejected_requests")
    rules = stored_rules(spark, data_dir)
    return write_table(recommend.recommend_products(requests, rules, regex=regex), f"{folder}/recommendations")


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five products per request; requests with no list are written apart."""
    return _recommend(spark, data_dir, regex=False)


def recommend_products_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``recommend_products``, reading each typed name as a case-insensitive pattern."""
    return _recommend(spark, data_dir, regex=True)


def recommend_for_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new products to every customer from its purchase history."""
    return recommend.recommend_for_customers(passing_lines(spark, data_dir), stored_rules(spark, data_dir))


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each hidden item of later baskets under rules from earlier ones; the hit rate is written apart."""
    clean = cut_lineage(uncoded(spark, data_dir).select("invoice", "description", "quantity", "invoice_date"))
    split = cut_lineage(backtest.split_baskets(basket.baskets(clean), clean))
    rules = cut_lineage(basket.rules_of_baskets(split.where("not is_later").select("invoice", "items")))
    folder = new_run_folder(spark, "backtest_recommendations")
    ranks = write_table(backtest.hidden_item_ranks(split.where("is_later"), rules), f"{folder}/ranks")
    write_table(ranks.agg(F.count("item").alias("hidden_items"), F.count("rank").alias("recommended"),
                          (F.count("rank") / F.count("item")).alias("share")), f"{folder}/hit_rate")
    return ranks
