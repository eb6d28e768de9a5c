"""Near copies, repeated passages and neighbours against brute force."""
import hashlib
import random

import numpy as np
import pandas as pd
import pytest
import xxhash

import corpus_pipeline
from tillroll.llm import neighbours, passages, simhash
from tillroll.llm.components import connected_components


def words(draw, n):
    return [f"w{draw.randrange(500)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made up for the test: copies, near copies, shared passages, repeats, nulls and empty texts."""
    draw, rows = random.Random(4), [(100, None), (101, ""), (None, "a b c"), (102, "A b C")]
    shared = words(draw, 90)
    for i in range(60):
        body = words(draw, draw.randint(1, 200))
        at = draw.randint(0, len(body))
        rows.append((i, " ".join(body[:at] + shared[draw.randint(0, 20):draw.randint(60, 90)] + body[at:] if i % 3 == 0 else body)))
    rows += [(200, rows[10][1]), (201, rows[10][1]), (5, rows[9][1]), (202, " ".join(shared * 40))]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, row string, spans string")


def test_repeated_passages_match_brute_force(corpus):
    rows = [(r.doc_id, (r.text or "").split()) for r in corpus.collect()]
    last = float("inf")
    first: dict = {}
    for i, w in rows:
        for k in range(len(w) - 49):
            first[tuple(w[k:k + 50])] = min(first.get(tuple(w[k:k + 50]), last), last if i is None else i)
    wanted = sorted((i or -1, len(w), len({k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < (last if i is None else i)
                                           for j in range(50)})) for i, w in rows)
    got = passages.remove_repeated_passages(corpus)
    assert got.columns == [*corpus.columns, "kept"]
    assert sorted((r.doc_id or -1, r.kept.n_words, r.kept.n_removed) for r in got.collect()) == wanted
    assert passages.passage_digests(corpus.limit(0)).count() == 0


def test_a_very_common_passage_is_answered_in_parts():
    draw = random.Random(3)
    rows = []
    for key, size in ((3, 1), (5, 400), (6, 2), (9, 90), (11, 1)):
        rows += [(key, draw.randrange(3 if key == 9 else 10**6), i, i << 2 | draw.choice([passages.ASKED] * 9 + [passages.ANSWERED]))
                 for i in range(size)]
    rows += [(12, 7, 1, 4 | passages.KNOWN), (13, 7, 1, 8 | passages.ANSWERED)]
    table = pd.DataFrame(sorted(rows), columns=["key", "id", "row", "span"])
    for keep_first in (False, True):
        want = []
        for key, id_, row, span in table.itertuples(index=False):
            group = table[(table["key"] == key) & (table["span"] & 3 != passages.ANSWERED)]
            shared = group["id"].nunique() > 1 or (group["span"] & 3 == passages.KNOWN).any()
            if span & 3 == passages.ANSWERED or (shared if keep_first else id_ > group["id"].min()):
                want.append((row, (span >> 2) << 32 | span >> 2))
        for size in (1, 7, 64, 1000):
            parts = [table.iloc[i:i + size] for i in range(0, len(table), size)]
            got = pd.concat(passages.answers(keep_first)(iter(parts)))
            assert sorted(got.itertuples(index=False, name=None)) == sorted(want)
            assert max(len(part) for part, _ in passages.answerable(iter(parts))) <= size + 40


def test_layout_around_a_cut_passage_stays(spark):
    passage = "\n".join(f"w{i}" for i in range(60))
    rows = [(1, f"{passage}\n\nfirst"), (2, f"é  a:\n\n\t{passage}\n\n    b\u00a0c\n  d\n"), (3, " own\n\n  text ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.kept.text for r in passages.remove_repeated_passages(docs).collect()}
    assert kept == {1: rows[0][1], 2: "é  a:\n\n\t\n\n    b\u00a0c\n  d\n", 3: rows[2][1]}
    digests = {r.doc_id: r.kept_sha256 for r in passages.passage_digests(docs).collect()}
    assert digests == {i: hashlib.sha256(b" ".join(t.encode().split())).hexdigest() for i, t in kept.items()}


@pytest.mark.parametrize("hot_key", [simhash.HOT_KEY, 1])
def test_near_duplicates_match_brute_force(corpus, monkeypatch, hot_key):
    monkeypatch.setattr(simhash, "HOT_KEY", hot_key)
    got = simhash.near_duplicates(corpus).collect()
    component = {r.fingerprint: None for r in got}
    for fp in component:
        reach, todo = {fp}, [fp]
        while todo:
            a = int(todo.pop(), 16)
            near = {b for b in component if b not in reach and (a ^ int(b, 16)).bit_count() <= 2}
            reach |= near
            todo += near
        component[fp] = min((r.doc_id for r in got if r.fingerprint in reach and r.doc_id is not None), default=None)
    assert all(r.component_id == component[r.fingerprint] for r in got)
    assert simhash.near_duplicates(corpus.limit(0)).count() == 0


@pytest.mark.parametrize("hot_key", [simhash.HOT_KEY, 1])
def test_fingerprints_link_at_two_bits_and_not_at_three(spark, monkeypatch, hot_key):
    monkeypatch.setattr(simhash, "HOT_KEY", hot_key)
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs)
    draw, rows = random.Random(11), []
    for group in range(300):
        fp = draw.getrandbits(64)
        for apart in range(4):
            twin = fp
            for bit in draw.sample(range(64), apart):
                twin ^= 1 << bit
            rows += [(len(rows), fp), (len(rows) + 1, twin)]
            fp = draw.getrandbits(64)
    signed = [(i, fp - (fp >> 63 << 64)) for i, fp in rows]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark.createDataFrame(signed, "doc_id long, fp long")).collect()}
    for (a, x), (b, y) in zip(rows[::2], rows[1::2]):
        assert (got[a] == got[b]) == ((x ^ y).bit_count() <= 2)


def test_fingerprints_match_their_definition(corpus):
    for row in simhash.fingerprints(corpus, 3).join(corpus, "doc_id").collect():
        found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row.text or "").split()
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert row.fp % (1 << 64) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) or \
            row.doc_id in (5, None)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (98, 99), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 99: 98}


def test_neighbours_reach_the_wanted_recall(spark):
    values = np.random.default_rng(1).normal(size=(900, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = values @ values[query]
        assert np.allclose(found["score"], scores[found["vec_id"]]) and found["score"].is_monotonic_decreasing
        hits += len({*found["vec_id"]} & {*[i for i in np.argsort(-scores) if i != query][:20]})
    assert hits / (45 * 20) >= 0.9
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_a_repeated_query_gets_one_whole_list(spark):
    values = np.random.default_rng(5).normal(size=(60, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in [*enumerate(values), (20, values[20]), (7, values[7])]],
                                    "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 20")).toPandas()
    assert len(found) == 20 and found["vec_id"].nunique() >= 19 and list(found["rank"]) == list(range(1, 21))


def test_neighbours_of_outliers_are_all_found(spark):
    """Tight groups make the radius small; the few vectors far from them still get whole lists."""
    draw = np.random.default_rng(2)
    groups = np.repeat(draw.normal(size=(20, 32)), 60, axis=0)
    values = np.concatenate([groups + draw.normal(scale=0.01, size=groups.shape), draw.normal(size=(6, 32))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0 or vec_id >= 1200")).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == 126
    few = neighbours.nearest_neighbours(vectors.where("vec_id >= 1190"), vectors.where("vec_id >= 1200")).toPandas()
    assert (few.groupby("query_id").size() == 15).all() and few["query_id"].nunique() == 6


def test_stages_keep_columns_and_rows_whatever_the_documents_hold(spark, small_dir):
    """Made up for the test: nulls, repeats, a very long text, and columns named like the stages' own."""
    body = " ".join(f"ba{i % 7}na the of {i % 5}" for i in range(60))
    rows = [(None, body + " one", None, 1), (1, None, "en", None), (2, "", "en", 0), (3, "the of and " * 30_000, "en", 5),
            (4, body, "en", 3), (4, body, "en", 3), (5, "tail before " + body + " tail after", "en", 2)]
    docs = spark.createDataFrame([(*r, "own", "own", "own") for r in rows],
                                 "doc_id long, text string, lang string, n_chars long, kept string, row_key string, l string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            out = stage(spark, table, small_dir)
            assert out.columns == docs.columns, name
            assert all(r.kept == r.row_key == r.l == "own" for r in out.collect()), name
    assert corpus_pipeline.packed_sequences(spark, docs, small_dir).count() >= len(rows)


def test_pipeline_packs_what_the_stages_keep(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = packed.select("doc_id").distinct().count()
    assert 0.7 * documents.count() < kept < documents.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
