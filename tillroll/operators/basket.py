"""Basket mining: baskets per invoice, frequent itemsets and association rules.

Frequent itemsets are counted level by level over baskets held as bits.
Rules are derived from the itemsets with DataFrame joins, so consequents of
any size are kept.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import code_point_codes
from tillroll.operators.itemsets import count_itemsets
from tillroll.session import cut_lineage, new_run_folder
from tillroll.sources.sinks import write_table

DEFAULT_MIN_SUPPORT = 0.015
DEFAULT_MIN_CONFIDENCE = 0.5
DEFAULT_MIN_LIFT = 1.5

ITEMSET_SCHEMA = "items array<string>, freq bigint, support double"
RULE_SCHEMA = ("antecedent array<string>, consequent array<string>, "
               "support double, confidence double, lift double")


def baskets(lines: DataFrame, item: Column | str = "description") -> DataFrame:
    """One row per non-null invoice: sorted distinct items with positive net quantity.

    Quantities are first netted per (invoice, item), combined map-side, so an
    invoice with very many lines is reduced to one row per item before the
    second aggregation gathers its basket.  An invoice left with no item
    keeps an empty basket.
    """
    item_col = F.col(item) if isinstance(item, str) else item
    net = (lines.where(F.col("invoice").isNotNull())
           .groupBy(F.col("invoice").cast("string").alias("invoice"), item_col.alias("_item"))
           .agg(F.sum("quantity").alias("_qty")))
    return (net.groupBy("invoice")
            .agg(F.array_sort(F.collect_list(
                F.when((F.col("_qty") > 0) & F.col("_item").isNotNull(), F.col("_item")))).alias("items"))
            .withColumn("item_count", F.size("items")))


def min_count(min_support: float, n: int) -> int:
    """Least basket count c with c / n >= min_support, compared as the ratio itself."""
    c = max(0, math.ceil(min_support * n))
    while c > 0 and (c - 1) / n >= min_support:
        c -= 1
    while c / n < min_support:
        c += 1
    return max(c, 1)


def frequent_itemsets(basket_table: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT):
    """Every item set in at least ``min_support`` of the baskets, and the basket count N."""
    spark = basket_table.sparkSession
    table = cut_lineage(basket_table.select("items"))
    n = table.count()
    if n == 0:
        return spark.createDataFrame([], ITEMSET_SCHEMA), 0
    count = min_count(min_support, n)
    if count > n:
        return spark.createDataFrame([], ITEMSET_SCHEMA), n
    sets = count_itemsets(table, count).withColumn("support", F.col("freq") / F.lit(float(n)))
    return sets, n


def _lattice(itemsets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The itemsets under numbers, and the step from each to every set with one item less.

    Steps hold ``set``, its count ``freq``, the left out ``item`` (a number in
    the order of names), the smaller set ``rest`` and its count ``rest_freq``.
    """
    folder = new_run_folder(itemsets.sparkSession, "itemsets")
    items = code_point_codes(itemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("name")), "name", "item")
    # Numbered as they are written, so that a repeated task cannot give a set another number.
    sets = write_table(cut_lineage(itemsets.select("items", "freq")).withColumn("set", F.monotonically_increasing_id()),
                       f"{folder}/sets")
    less = (sets.where(F.size("items") > 1).select("set", "freq", "items", F.explode("items").alias("name"))
            .select("set", "freq", "name", F.array_remove("items", F.col("name")).alias("items")))
    smaller = sets.select("items", F.col("set").alias("rest"), F.col("freq").alias("rest_freq"))
    steps = less.join(smaller, "items").join(items, "name").select("set", "freq", "item", "rest", "rest_freq")
    singles = (sets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("name"), F.col("set").alias("single"))
               .join(items, "name").select("item", "single"))
    return sets, write_table(steps.join(singles, "item"), f"{folder}/steps")


def association_rules(itemsets: DataFrame, n: int, min_lift: float = 1.0, min_confidence: float | None = None) -> DataFrame:
    """Every split A -> C of every frequent set of two or more items, with lift >= ``min_lift``.

    Consequents grow item by item, in the order of names. Moving an item from
    A to C never raises the confidence, so with ``min_confidence`` a split
    that does not exceed it is dropped with all that would grow from it.
    Itemsets may have any size; the work follows the splits that are kept.
    With ``min_lift`` 1 the test uses exact integer counts:
    freq(S) * N >= freq(A) * freq(C).
    """
    spark = itemsets.sparkSession
    if n == 0:
        return spark.createDataFrame([], RULE_SCHEMA)
    sets, steps = _lattice(itemsets)
    freq_s, freq_a, freq_c = F.col("freq"), F.col("freq_a"), F.col("freq_c")
    firm = F.lit(True) if min_confidence is None else freq_s / freq_a > min_confidence
    level = steps.select("freq", F.col("rest").alias("a"), F.col("rest_freq").alias("freq_a"),
                         F.col("single").alias("c"), F.col("item").alias("last")).where(firm)
    shrink = steps.select(F.col("set").alias("a"), "item", F.col("rest").alias("next_a"), F.col("rest_freq").alias("next_freq"))
    grow = steps.select(F.col("rest").alias("c"), "item", F.col("set").alias("next_c"))
    folder, size, found = new_run_folder(spark, "rules"), 1, []
    while not found or not found[-1].isEmpty():
        found.append(write_table(level, f"{folder}/{size}"))
        level = (found[-1].join(shrink, "a").where("item > last")
                 .select("freq", F.col("next_a").alias("a"), F.col("next_freq").alias("freq_a"), "c", "item").where(firm)
                 .join(grow, ["c", "item"]).select("freq", "a", "freq_a", F.col("next_c").alias("c"), F.col("item").alias("last")))
        size += 1
    rules = (reduce(DataFrame.union, found)
             .join(sets.select(F.col("set").alias("c"), F.col("items").alias("consequent"), F.col("freq").alias("freq_c")), "c"))
    big, n_d = "decimal(38,0)", F.lit(float(n))
    confidence = freq_s / freq_a
    lift = confidence / (freq_c / n_d)
    exact = freq_s.cast(big) * F.lit(n).cast(big) >= freq_a.cast(big) * freq_c.cast(big)
    return (rules.where(exact if min_lift == 1.0 else lift >= min_lift)
            .join(sets.select(F.col("set").alias("a"), F.col("items").alias("antecedent")), "a")
            .select("antecedent", "consequent", (freq_s / n_d).alias("support"),
                    confidence.alias("confidence"), lift.alias("lift")))


def strong_rules(rules: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                 min_lift: float = DEFAULT_MIN_LIFT) -> DataFrame:
    """Rules with confidence and lift strictly above the thresholds (before any rounding)."""
    return rules.where((F.col("confidence") > min_confidence) & (F.col("lift") > min_lift))


def rules_of_baskets(basket_table: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                     min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                     min_lift: float = DEFAULT_MIN_LIFT) -> DataFrame:
    """Frequent itemsets and strong rules of baskets; empty when nothing is frequent."""
    sets, n = frequent_itemsets(basket_table, min_support)
    return strong_rules(association_rules(sets, n, min_confidence=min_confidence), min_confidence, min_lift)


def mine_rules(lines: DataFrame, item: Column | str = "description",
               min_support: float = DEFAULT_MIN_SUPPORT,
               min_confidence: float = DEFAULT_MIN_CONFIDENCE,
               min_lift: float = DEFAULT_MIN_LIFT) -> DataFrame:
    """Strong rules from invoice lines."""
    return rules_of_baskets(baskets(lines, item), min_support, min_confidence, min_lift)


def support_sweep(basket_table: DataFrame, supports: tuple[float, ...]) -> DataFrame:
    """Itemsets, largest itemset and strong rules for each minimum support.

    Mines once, at the lowest support: a higher one keeps exactly the sets and
    rules whose own support reaches it.
    """
    sets, n = frequent_itemsets(basket_table, min(supports))
    sets = cut_lineage(sets)
    rules = strong_rules(association_rules(sets, n, min_confidence=DEFAULT_MIN_CONFIDENCE))
    levels = F.explode(F.filter(F.array(*[F.lit(float(s)) for s in supports]), lambda s: F.col("support") >= s))
    # Many sets and rules share a support, so counts per support leave few rows to spread over the levels.
    by_set = (sets.groupBy("support").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("items")).alias("largest"))
              .select(levels.alias("min_support"), "n", "largest").groupBy("min_support")
              .agg(F.sum("n").alias("itemset_count"), F.max("largest").alias("largest_itemset")))
    by_rule = (rules.groupBy("support").agg(F.count(F.lit(1)).alias("n"))
               .select(levels.alias("min_support"), "n").groupBy("min_support").agg(F.sum("n").alias("rule_count")))
    asked = basket_table.sparkSession.createDataFrame([(float(s),) for s in supports], "min_support double")
    return (asked.join(by_set, "min_support", "left").join(by_rule, "min_support", "left")
            .select("min_support", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in
                                     (("itemset_count", "bigint"), ("largest_itemset", "int"), ("rule_count", "bigint"))]))


def rule_records(rules: DataFrame, places: int = 4) -> DataFrame:
    """Rules as readable text and one JSON record each, metrics rounded to ``places``."""
    ante = F.array_join("antecedent", ", ")
    cons = F.array_join("consequent", ", ")
    record = F.to_json(F.struct(ante.alias("antecedents"), cons.alias("consequents"),
                                F.round("support", places).alias("support"),
                                F.round("confidence", places).alias("confidence"),
                                F.round("lift", places).alias("lift")))
    return rules.select(ante.alias("antecedents"), cons.alias("consequents"), record.alias("record"))


def _baskets_sql() -> str:
    from tillroll.operators.clean import CLEAN_LINES_SQL
    return f"""
WITH clean AS ({CLEAN_LINES_SQL}),
net AS (SELECT invoice, description, sum(quantity) AS q FROM clean WHERE invoice IS NOT NULL GROUP BY 1, 2)
SELECT invoice, list_sort(coalesce(list(description) FILTER (WHERE q > 0), [])) AS items,
       CAST(count(*) FILTER (WHERE q > 0) AS INTEGER) AS item_count
FROM net GROUP BY invoice
"""


# Reference SQL (DuckDB) of the baskets over a view ``invoice_lines``.
BASKETS_SQL = _baskets_sql()
