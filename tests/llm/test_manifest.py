"""The manifest and its proofs against a tree built leaf by leaf."""
from hashlib import sha256
from zlib import crc32

import pytest

from tillroll.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, leaf int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Every leaf's siblings, in brute force, and the top."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    siblings = []
    for at in range(len(nodes)):
        siblings.append([])
        for level in levels[:-1]:
            siblings[-1] += [(at & 1, level[at ^ 1])] if at ^ 1 < len(level) else [(0, "")]
            at //= 2
    return levels[-1][0], siblings


def rows():
    """Made up for the test: nulls, empty and long texts, repeated rows and languages of odd sizes."""
    out = [(i, f"s{i % 3}", "en", i * 7, f"text é {i}", "x", 1) for i in range(37)]
    out += [(100 + i, None, "fr", None, "long " * 5000 if i else "", "x", 1) for i in range(5)]
    return out + [(200, "s", None, 3, None, "x", 1), (201, "s", "Δ", 0, "a", "x", 1), (3, "s0", "en", 21, "text é 3", "x", 1)]


def leaf(doc_id, source, lang, n_chars, text, *_):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


@pytest.mark.parametrize("block_levels", [2, manifest.BLOCK_LEVELS])
def test_every_proof_matches_brute_force(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    docs, trees = rows(), {}
    for row in sorted(docs, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0], leaf(*r))):
        trees.setdefault(row[2], []).append(row)
    tops = {lang: tree([leaf(*r) for r in own]) for lang, own in trees.items()}
    root, above = tree([top for top, _ in tops.values()])
    wanted = []
    for (lang, own), upper in zip(trees.items(), above):
        for row, path in zip(own, tops[lang][1]):
            raised = row[3] is not None and crc32(str(row[0]).encode()) % 7 == 0
            folded = leaf(*row[:3], row[3] + 1, row[4]) if raised else leaf(*row)
            for left, node in path + upper:
                folded = h(node, folded) if left else h(folded, node)
            wanted.append((row[0], leaf(*row), tops[lang][0], root, h(*[n for _, n in path + upper]), folded, not raised))
    got = manifest.audit_tampering(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(wanted)
    assert {r.verified for r in got} == {True, False}


def test_a_few_documents_are_proved_without_the_others(spark):
    leaves = spark.range(300).selectExpr("id as doc_id", "'=en' as tree", "sha2(cast(id as string), 256) as leaf")
    whole = manifest.build_manifest(leaves)
    some = manifest.prove(whole, whole.leaves.where("doc_id in (0, 17, 18, 299)")).collect()
    assert {r.doc_id for r in some} == {0, 17, 18, 299} and all(r.verified and r.folded_root == whole.root for r in some)
    # Two neighbours need no node from each other's level.
    assert (0, 18) not in manifest.missing_nodes([17 - 1, 17, 18, 19], 300)
    assert manifest.missing_nodes([4], 5) == [(2, 0)]


def test_an_empty_table_gives_no_rows(spark):
    assert manifest.audit_tampering(spark.createDataFrame([], SCHEMA)).collect() == []
