import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden
from tillroll.operators import basket, clean, itemsets


def _baskets_df(spark, baskets):
    return spark.createDataFrame([(str(i), sorted(set(b))) for i, b in enumerate(baskets)],
                                 "invoice string, items array<string>")


def _brute_itemsets(baskets, min_support):
    n = len(baskets)
    items = sorted({x for b in baskets for x in b})
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            freq = sum(1 for b in baskets if set(combo) <= set(b))
            if freq / n >= min_support:
                out[combo] = freq
                found = True
        if not found:
            break
    return out


def test_itemsets_match_brute_force(spark):
    rng = random.Random(7)
    items = list("abcdefg")
    baskets = [rng.sample(items, rng.randint(0, 5)) for _ in range(60)]
    sets, n = basket.frequent_itemsets(_baskets_df(spark, baskets), 0.1)
    got = {tuple(r["items"]): r["freq"] for r in sets.collect()}
    assert n == 60 and got == _brute_itemsets(baskets, 0.1)


def test_itemset_counts_add_up_over_blocks_and_slices(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "BLOCK_BASKETS", 70)
    monkeypatch.setattr(itemsets, "SLICE_GROUPS", 2)
    rng = random.Random(21)
    baskets = [rng.sample(list("abcdefgh"), rng.randint(0, 7)) for _ in range(300)]
    table = _baskets_df(spark, baskets).repartition(2)
    got = {tuple(r["items"]): r["freq"] for r in itemsets.count_itemsets(table, 30).collect()}
    assert got == _brute_itemsets(baskets, 0.1) and max(map(len, got)) > 3


def test_support_exactly_at_threshold_is_kept(spark):
    baskets = [["x"] if i < 7 else ["y"] for i in range(100)]
    sets, _ = basket.frequent_itemsets(_baskets_df(spark, baskets), 0.07)
    assert ("x",) in {tuple(r["items"]) for r in sets.collect()}


def test_rules_with_multi_item_consequents(spark):
    baskets = [["a", "b", "c"], ["a", "b", "c"], ["d"], ["d"]]
    sets, n = basket.frequent_itemsets(_baskets_df(spark, baskets), 0.5)
    assert sets.count() == 8
    rules = basket.association_rules(sets, n).collect()
    assert len(rules) == 12
    assert sum(1 for r in rules if len(r["consequent"]) == 2) == 3
    lifts = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["lift"] for r in rules}
    for (a, c), lift in lifts.items():
        assert abs(lifts[(c, a)] - lift) < 1e-12


def test_rules_against_brute_force_metrics(spark):
    rng = random.Random(3)
    baskets = [rng.sample(list("abcde"), rng.randint(1, 4)) for _ in range(40)]
    sets, n = basket.frequent_itemsets(_baskets_df(spark, baskets), 0.1)
    freq = _brute_itemsets(baskets, 0.1)
    expected = {}
    for s, fs in freq.items():
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                c = tuple(x for x in s if x not in a)
                if fs * n >= freq[a] * freq[c]:
                    expected[(a, c)] = (fs / n, fs / freq[a], fs / freq[a] / (freq[c] / n))
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], r["confidence"], r["lift"])
           for r in basket.association_rules(sets, n).collect()}
    assert set(got) == set(expected)
    for key, metrics in expected.items():
        assert all(abs(x - y) < 1e-12 for x, y in zip(got[key], metrics))


def test_weak_splits_are_skipped_without_losing_a_strong_rule(spark):
    rng = random.Random(5)
    baskets = [rng.sample(list("abcdef"), rng.randint(1, 6)) for _ in range(50)]
    sets, n = basket.frequent_itemsets(_baskets_df(spark, baskets), 0.1)
    every = basket.strong_rules(basket.association_rules(sets, n), 0.6, 1.1)
    firm = basket.strong_rules(basket.association_rules(sets, n, min_confidence=0.6), 0.6, 1.1)
    assert every.count() > 10 and sorted(map(str, every.collect())) == sorted(map(str, firm.collect()))


def test_a_set_of_35_items_costs_no_more_than_its_strong_splits(spark):
    """All 2**35 subsets could never be listed; here only those next to the large set are given."""
    items = [f"i{i:02}" for i in range(35)]
    rows = [(items, 10)] + [([x for x in items if x != out], 12 if out == "i07" else 30) for out in items] + [([x], 40) for x in items]
    sets = spark.createDataFrame(rows, "items array<string>, freq bigint")
    rule, = basket.association_rules(sets, 100, min_confidence=0.5).collect()
    assert rule.consequent == ["i07"] and len(rule.antecedent) == 34 and abs(rule.confidence - 10 / 12) < 1e-12


def test_golden_rules_and_empty_baskets(spark):
    lines = clean.clean_lines(golden(spark))
    b = basket.baskets(lines)
    assert b.count() == 5
    rules = basket.mine_rules(lines, min_support=0.3, min_confidence=0.5, min_lift=1.5).collect()
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], r["confidence"], r["lift"])
           for r in rules}
    assert got == {(("SAUCER",), ("TEA CUP",)): (0.4, 1.0, 2.5), (("TEA CUP",), ("SAUCER",)): (0.4, 1.0, 2.5)}


def test_nothing_frequent_gives_empty_rules(spark):
    lines = clean.clean_lines(golden(spark))
    assert basket.mine_rules(lines, min_support=0.99).count() == 0


def test_raw_baskets_keep_empty_invoices(spark):
    raw = golden(spark)
    b = {r.invoice: r["items"] for r in basket.baskets(raw).collect()}
    assert b["1009"] == [] and "C1003" in b


def test_rule_records_round_metrics(spark):
    import json
    rules = spark.createDataFrame([(["a"], ["b", "c"], 1 / 3, 2 / 3, 1.23456789)], basket.RULE_SCHEMA)
    rec = basket.rule_records(rules).first()
    assert rec.consequents == "b, c"
    assert json.loads(rec.record) == {"antecedents": "a", "consequents": "b, c", "support": 0.3333,
                                      "confidence": 0.6667, "lift": 1.2346}
