import math
import random

import numpy as np
import pytest

from tillroll.operators import classify


def _split(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, total_purchase double, invoice_count bigint, "
                                       "label int, is_test boolean")


def test_split_is_exact_disjoint_and_stable(spark):
    feats = spark.createDataFrame([(i, float(i * 37 % 1000), i % 7) for i in range(1, 101)],
                                  "customer_id bigint, total_purchase double, invoice_count bigint")
    a = classify.train_test_split(feats)
    rows = a.collect()
    assert sum(r.is_test for r in rows) == math.ceil(0.2 * 100) and len(rows) == 100
    b = classify.train_test_split(feats.repartition(7))
    assert sorted((r.customer_id, r.is_test) for r in rows) == sorted((r.customer_id, r.is_test) for r in b.collect())
    assert classify.test_size(15) == 3


def test_naive_bayes_matches_numpy(spark):
    rng = random.Random(1)
    rows = [(i, rng.uniform(0, 1000) + (800 if i % 3 == 0 else 0), rng.randint(1, 20), int(i % 3 == 0), i > 80)
            for i in range(1, 101)]
    split = _split(spark, rows)
    model = classify.gaussian_nb_fit(split.where("not is_test")).collect()
    train = np.array([(r[1], r[2], r[3]) for r in rows if not r[4]])
    eps = 1e-9 * max(train[:, 0].var(), train[:, 1].var())
    by = {m.label: m for m in model}
    for c in (0, 1):
        x = train[train[:, 2] == c]
        assert by[c]["count"] == len(x)
        assert abs(by[c].mean_total_purchase - x[:, 0].mean()) < 1e-9
        assert abs(by[c].var_total_purchase - (x[:, 0].var() + eps)) < 1e-6
    preds = {r.customer_id: r.prediction for r in classify.gaussian_nb_predict(split.where("is_test"), model).collect()}
    for cid, spend, inv, label, is_test in rows:
        if not is_test:
            continue
        scores = []
        for c in (0, 1):
            m = by[c]
            s = math.log(m.prior)
            for x, mu, var in ((spend, m.mean_total_purchase, m.var_total_purchase),
                               (inv, m.mean_invoice_count, m.var_invoice_count)):
                s += -0.5 * math.log(2 * math.pi * var) - (x - mu) ** 2 / (2 * var)
            scores.append(s)
        assert preds[cid] == int(np.argmax(scores))


def _brute_knn(train, test, k):
    out = {}
    for q in test:
        ranked = sorted(train, key=lambda t: (math.hypot(q[1] - t[1], q[2] - t[2]), t[0]))[:k]
        votes = {}
        for t in ranked:
            votes[t[3]] = votes.get(t[3], 0) + 1
        top = max(votes.values())
        out[q[0]] = min(lbl for lbl, v in votes.items() if v == top)
    return out


@pytest.mark.parametrize("per_band", [2, 64])
def test_knn_matches_brute_force_with_ties_and_shared_locations(spark, per_band):
    rng = random.Random(5)
    rows = []
    for i in range(1, 161):
        spend = float(rng.choice([10, 10, 20, 55]) if i % 4 == 0 else rng.randint(0, 300))
        rows.append((i, spend, rng.randint(1, 5), rng.randint(0, 1), i % 5 == 0))
    split = _split(spark, rows)
    got = {r.customer_id: r.prediction for r in
           classify.knn_predict(split.where("not is_test"), split.where("is_test"), 5, per_band=per_band).collect()}
    want = _brute_knn([r for r in rows if not r[4]], [r for r in rows if r[4]], 5)
    assert got == want


def test_confusion_and_report(spark):
    preds = spark.createDataFrame([(1, 0, 0), (2, 0, 0), (3, 1, 0), (4, 1, 0)],
                                  "customer_id bigint, label int, prediction int")
    cm = {(r.label, r.prediction): r["count"] for r in classify.confusion_matrix(preds).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 2, (1, 1): 0}
    rep = {r["class"]: r for r in classify.classification_report(classify.confusion_matrix(preds)).collect()}
    assert rep["0"].precision == 0.5 and rep["0"].recall == 1.0 and abs(rep["0"].f1 - 2 / 3) < 1e-12
    assert rep["1"].precision == 0 and rep["1"].f1 == 0
    assert rep["accuracy"].f1 == 0.5 and rep["accuracy"].precision is None
    assert abs(rep["macro avg"].f1 - 1 / 3) < 1e-12 and rep["weighted avg"].support == 4


@pytest.mark.parametrize("n_train", [1, 4, 27, 127])
def test_few_training_rows_match_brute_force(spark, n_train):
    rng = random.Random(n_train)
    rows = [(i, float(rng.randint(0, 50)), rng.randint(1, 9), rng.randint(0, 1), i >= n_train) for i in range(n_train + 10)]
    split = _split(spark, rows)
    got = {r.customer_id: r.prediction for r in classify.knn_predict(split.where("not is_test"), split.where("is_test")).collect()}
    for i, x, y, _, is_test in rows:
        if is_test:
            near = sorted((math.hypot(x - a, y - b), j, label) for j, a, b, label, test in rows if not test)[:5]
            votes = [label for *_, label in near]
            assert got[i] == max((0, 1), key=lambda v: (votes.count(v), -v))


def test_naive_bayes_with_constant_features(spark):
    split = _split(spark, [(1, 5.0, 2, 1, False), (2, 5.0, 2, 1, False), (3, 5.0, 2, 0, False), (4, 9.0, 1, 0, True)])
    model = classify.gaussian_nb_fit(split.where("not is_test")).collect()
    assert classify.gaussian_nb_predict(split.where("is_test"), model).first().prediction == 1
    model = classify.gaussian_nb_fit(split.where("customer_id = 3")).collect()
    assert classify.gaussian_nb_predict(split.where("is_test"), model).first().prediction == 0
