"""Tokens, packing, quality, language and severity against plain computations."""
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import bpe, language, packing, quality, sharding, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string"
# Made up for the test: nulls, empty and very long texts, ties, repeated rows and odd characters.
ODD = [(1, None, "en"), (2, "", None), (3, "the cat sat on the mat " * 3000, "en"), (4, "one  two\n\tthree <|endoftext|>", "en"),
       (4, "one  two\n\tthree <|endoftext|>", "en"), (5, "漢字 🙂 1234 '''", "de"), (None, "le chat est là", "fr"), (6, "!!! ???", "fr")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "x", 1) for row in ODD], SCHEMA + ", sequence_id string, level int")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_encoding_equals_the_tokenizer_library(library):
    own = bpe.Bpe(bpe.read_vocabulary())
    encoder, fast, draw = bpe.TextEncoder(own, limit=50), bpe.fast_encoder(own), random.Random(5)
    parts = [" ", "  ", "\n", "cat", "Bc", "'s", "12", "é", "<|endoftext|>", "\x1c", "\xa0", "!", "漢", "🙂", "\r\n", ".,"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text) == fast(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_packing_equals_best_fit_decreasing():
    draw = random.Random(3)
    for _ in range(200):
        capacity, lengths = 50, [draw.randint(1, 50) for _ in range(draw.randint(1, 100))]
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits)[1]] -= length
            else:
                rooms.append(capacity - length)
        counts = Counter(lengths)
        length = np.repeat(list(counts), list(counts.values()))
        plan = packing.PackingPlan(counts, capacity)
        sequence, offset = plan.place(length, np.concatenate([np.arange(n) for n in counts.values()]))
        used = [sorted(zip(offset[sequence == s], length[sequence == s])) for s in range(plan.n_sequences)]
        assert all(a + n == b for row in used for (a, n), (b, _) in zip(row, row[1:])) and all(row[0][0] == 0 for row in used)
        assert sorted(capacity - sum(row[-1]) for row in used) == sorted(rooms)


def test_packed_pieces_and_matrices_hold_every_token(spark, odd, library):
    vocabulary = bpe.read_vocabulary()
    wanted = sorted(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in ODD)
    pieces = packing.pack_documents(odd, vocabulary).toPandas()
    assert pieces["length"].sum() == sum(wanted) and (pieces.groupby("sequence_id")["length"].sum() <= 2048).all()
    rows = token_files.token_matrices(odd, vocabulary).collect()
    texts = Counter()
    own = bpe.Bpe(vocabulary)
    parts: dict = {}
    for r in rows:
        ids = np.frombuffer(r.input_ids, "<u2")
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            if doc == 3:
                parts[start] = ids[a:b]
            else:
                texts[doc, own.decode(ids[a:b - 1].tolist())] += 1
    assert texts == Counter((i, t or "") for i, t, _ in ODD if i != 3)
    assert own.decode(np.concatenate([parts[s] for s in sorted(parts)])[:-1].tolist()) == ODD[2][1]
    assert packing.pack_documents(odd.limit(0), vocabulary).count() == token_files.token_matrices(odd.limit(0), vocabulary).count() == 0


def test_shards_are_even_and_moves_are_few(spark, odd):
    sizes = {slot: 1 + slot % 97 for slot in range(4096)}
    first = sharding.SlotMap.initial(8).rebalanced(sizes, 8)
    grown = first.rebalanced(sizes, 9)
    totals = [sum(sizes[s] for s, shard in enumerate(grown.shards) if shard == k) for k in range(9)]
    assert max(totals) - min(totals) <= 1 and grown.version == 3
    assert sum(a != b for a, b in zip(first.shards, grown.shards)) < 4096 / 6
    rows = sharding.shard_by_bytes(odd, 3).toPandas()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard")) and len(rows) == len(ODD)


def test_stored_slot_map_keeps_documents_in_place(spark, odd, scratch):
    rows = [(i, "x" * (i * 37 % 400), "en") for i in range(2000)]
    docs, path = spark.createDataFrame(rows, SCHEMA), f"{scratch}/slots"
    first = sharding.shard_by_bytes(docs, 4, map_path=path).toPandas().set_index("doc_id")
    grown = docs.union(spark.createDataFrame([(5000 + i, "y" * 300, "en") for i in range(60)], SCHEMA))
    second = sharding.shard_by_bytes(grown, 4, map_path=path).toPandas().set_index("doc_id")
    again = sharding.shard_by_bytes(grown, 4, map_path=path).toPandas().set_index("doc_id")
    assert (second["shard"].reindex(first.index) != first["shard"]).mean() < 0.1 and (second["shard"] == again["shard"]).all()
    assert first["map_version"].max() < second["map_version"].max() == again["map_version"].max()
    assert sharding.read_slot_map(spark, path).version == second["map_version"].max()
    totals = second.groupby("shard")["size"].sum()
    assert totals.max() - totals.min() < 0.01 * totals.sum()
    for row in sharding.shard_by_bytes(odd, 3).collect():
        texts = {(len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t, _ in ODD if i == row.doc_id}
        assert (row["size"], row.text_crc32) in texts
    assert sharding.shard_by_bytes(odd.limit(0), 3).count() == 0


def test_repeated_windows_match_brute_force(spark, odd):
    draw = random.Random(2)
    for _ in range(200):
        words = [draw.choice([b"a", b"b"]) for _ in range(draw.randint(0, 40))]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert quality.repeated_window_words(words) == len(covered)
    labels = spark.createDataFrame([(3, 1), (None, 1)], "doc_id long, quality int")
    judged = quality.judge_quality(odd, labels).collect()
    assert len(judged) == len(ODD) and not any(r.kept for r in judged)


def test_levels_are_certified_only_with_enough_labels():
    assert quality.certified_levels({"a": {16: 50}, "b": {16: 5000}}, 0.01, 0.05) == {"a": -1, "b": 15}
    assert quality.certified_levels({"b": {3: 100, 16: 4900}}, 0.01, 0.05) == {"b": 2}


def test_language_on_held_out_documents(spark, small_dir, odd):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = language.identify_languages(docs).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    found = {r.doc_id: r for r in language.identify_languages(odd).collect()}
    assert all(found[i].lang_pred == "und" for i in (1, 2, 6))


def test_languages_are_learned_from_every_labelled_text(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, 'ab', 'ac') as text", "'xx' as lang")
    # After " ", "a" came 4,000 times; after " a", "b" came 1,000 times out of 4,000, with two letters to choose from.
    bits = language.train_trees(docs).word_bits(b" ab")
    assert bits == pytest.approx([np.log2(4001 / 4000) + np.log2(4002 / 1000)])


def test_gram_counts_match_plain_counting():
    words = language.spaced_words("Über the  theme\n\na b")
    plain = Counter(w[start:end] for w in words for end in range(2, len(w) + 1) for start in range(max(0, end - 5), end))
    counted = language.gram_counts("en", words)
    assert {language.gram_bytes(int(g)): n for g, n in zip(counted["gram"], counted["n"])} == plain


def test_letter_junk_goes_and_clean_documents_stay(spark, small_dir):
    # Made up for the test: random letters in the shape of words, and signs that are numeric but no letters.
    draw = random.Random(9)
    junk = [(-i, " ".join("".join(draw.choice("bcdfghjklmnpqrstvwxz") for _ in range(7)) for _ in range(60)), None) for i in range(1, 20)]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([*junk, (-50, "½ ² ①", None), (-51, None, None), (-52, "", None)], docs.schema)
    kept = {r.doc_id for r in language.in_known_language(docs.union(odd)).collect()}
    assert min(kept) >= 0 and len(kept) >= 0.99 * docs.count()
    assert {r.lang_pred for r in language.identify_languages(docs.union(odd)).where("doc_id <= -50").collect()} == {"und"}
    assert language.in_known_language(docs.limit(0)).count() == 0


def test_severity_follows_the_labels(spark, small_dir, odd):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_severity(docs, labels).withColumnRenamed("toxic", "found").join(labels, "doc_id").collect()
    assert np.mean([r.found == bool(r.toxic) for r in scored if r.toxic is not None]) > 0.97
    assert toxicity.score_severity(odd, labels.limit(0)).where("toxic").count() == 0


def test_toxic_share_does_not_depend_on_the_sample_size(spark):
    # Made up for the test: "grim" is common in toxic texts, yet most texts that hold it are clean.
    draw, rows = random.Random(6), []
    for i in range(3000):
        toxic = i % 10 == 0
        words = [draw.choice("abcdefgh") * 3 for _ in range(5)]
        words += ["grim"] * (draw.random() < (0.6 if toxic else 0.15)) + ["vile"] * (toxic and draw.random() < 0.5)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    whole, part = (toxicity.score_severity(docs.drop("toxic"), docs.drop("text"), n).where("toxic").count() / 3000 for n in (4000, 200))
    assert 0.03 < whole < 0.08 and abs(whole - part) < 0.02


def test_ordinal_thresholds_keep_their_order():
    rows = [[0]] * 40 + [[1]] * 40 + [[1, 2]] * 40
    weights, cuts = toxicity.fit_cumulative_link(rows, np.repeat([0, 1, 2], 40), 3)
    above = [1 / (1 + np.exp(cuts - weights[r].sum())) for r in ([0], [1], [1, 2])]
    assert cuts[0] < cuts[1] and [int(a.sum().round()) for a in above] == [0, 1, 2]
