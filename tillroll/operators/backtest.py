"""Would the recommender have suggested what later invoices held?

Rules come from earlier baskets.  Each item of a later basket is hidden in
turn, and the other items ask for recommendations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import broadcast_if_small, code_point_codes, ordered_positions
from tillroll.operators.classify import test_size
from tillroll.operators.recommend import MAX_RECOMMENDATIONS, name_products
from tillroll.session import cut_lineage


def split_baskets(baskets: DataFrame, clean: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Mark the last ``fraction`` of the dated baskets, by the first date on their lines, as ``is_later``."""
    dates = (clean.where("invoice_date is not null").groupBy(F.col("invoice").cast("string").alias("invoice"))
             .agg(F.min("invoice_date").alias("first_date")))
    dated = cut_lineage(baskets.join(dates, "invoice"))
    first_later = dated.count() - test_size(dated.count(), fraction)
    order = [F.col("first_date"), F.col("invoice")]
    return (ordered_positions(dated, order, F.col("first_date").cast("date"))
            .select("invoice", "items", (F.col("position") >= first_later).alias("is_later")))


def hidden_item_ranks(baskets: DataFrame, rules: DataFrame, limit: int = MAX_RECOMMENDATIONS) -> DataFrame:
    """The rank of each hidden item among the products recommended for the rest of its basket.

    Returns ``invoice``, ``item`` and ``rank`` (null beyond ``limit``) for
    baskets of two or more items.  A basket is scored once: each product keeps
    its best score and the best one that another name gives, which is its
    score when the first name is hidden.  Only products of rules are compared
    with each other, and those are as few as there are frequent items.
    Baskets, names and products go by numbers, which keeps the scores short.
    """
    same_name = Window.partitionBy("basket", "name")
    # ``first`` numbers the different names of a basket: the place of the first item with that name.
    hidden = cut_lineage(baskets.where(F.size("items") >= 2).withColumn("basket", F.monotonically_increasing_id())
                         .select("basket", "invoice", F.posexplode("items").alias("place", "item"))
                         .withColumn("name", F.trim("item"))
                         .withColumn("times", F.count(F.lit(1)).over(same_name))
                         .withColumn("first", F.min("place").over(same_name)))
    names = hidden.where("name <> '' and place = first").select("basket", "first", "name", F.lower("name").alias("key"))
    scores = cut_lineage(name_products(names, rules))
    codes = broadcast_if_small(code_point_codes(scores, "product"))
    scored = (names.join(broadcast_if_small(scores.join(codes, "product").drop("product")), "key")
              .select("basket", "code", "first", "lift", "confidence"))
    best = scored.groupBy("basket", "code").agg(
        F.max("lift").alias("l"), F.max_by("first", "lift").alias("l_first"),
        F.max("confidence").alias("c"), F.max_by("first", "confidence").alias("c_first"))
    second = scored.join(best, ["basket", "code"]).groupBy(*best.columns).agg(
        F.max(F.when(F.col("first") != F.col("l_first"), F.col("lift"))).alias("l2"),
        F.max(F.when(F.col("first") != F.col("c_first"), F.col("confidence"))).alias("c2"))
    held = (names.join(codes.withColumn("name", F.trim("product")), "name")
            .select("basket", "code", F.col("first").alias("held")))
    products = cut_lineage(second.join(held, ["basket", "code"], "left"))

    # An item whose trimmed name stays in the basket under another item is never recommended.
    asked = (hidden.where("times = 1 or name = ''").join(codes.withColumnRenamed("product", "item"), "item")
             .select("basket", "place", "code", F.expr("if(name = '', -1, first)").alias("gone")))
    lift, confidence = F.expr("if(l_first = gone, l2, l)"), F.expr("if(c_first = gone, c2, c)")
    own = (asked.join(products, ["basket", "code"])
           .select("basket", "place", "gone", F.col("code").alias("own"), lift.alias("own_lift"),
                   confidence.alias("own_confidence")).where("own_lift is not null"))
    rivals = (own.join(products, "basket").where("held is null or held = gone")
              .withColumn("lift", lift).withColumn("confidence", confidence))
    better = F.expr("lift > own_lift or lift = own_lift and (confidence > own_confidence "
                    "or confidence = own_confidence and code < own)")
    ranks = (rivals.groupBy("basket", "place").agg((F.count(F.when(better, 1)) + 1).cast("int").alias("rank"))
             .where(F.col("rank") <= limit))
    return hidden.join(ranks, ["basket", "place"], "left").select("invoice", "item", "rank")
