"""Aligned tokenizers against all pairs of tokens."""
import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm import alignment, bpe

# Made up for the test: nulls, empty and long texts, repeated rows, special names, rare scripts and odd blanks.
TEXTS = [None, "", "the cat sat on the mat", "the cat sat on the mat", "  two  blanks\n\n\tand tabs ", "漢字 🙂 naïve <|endoftext|> </s> <0x41>",
         "a▁b", "unbelievable misalignments everywhere " * 300, "x", " ", "½ ﬁ   café", "\x00 null \r\n"]


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, bpe.VOCABULARY_FILE))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_proto=alignment.read_piece_model())


def ranges(sizes):
    ends = [sum(sizes[:i + 1]) for i in range(len(sizes))]
    return list(zip([0, *ends], ends))


def by_all_pairs(text, libraries):
    first, second = libraries
    spaced, letters = " " + (text or ""), bpe.byte_letters()
    a, b = first.encode(spaced, add_special_tokens=False).ids, second.encode(text or "")
    a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b, map(second.id_to_piece, b))]
    if not text or b"".join(a_bytes) != spaced.encode() or b"".join(b_bytes) != spaced.encode():
        return [], [], "", []
    at, bt = ranges(list(map(len, a_bytes))), ranges(list(map(len, b_bytes)))
    links = [(a[i], b[j]) for i, (s, e) in enumerate(at) for j, (t, f) in enumerate(bt) if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e in at} & {e for _, e in bt}):
        inside = [",".join(str(i) for i, (s, e) in zip(ids, spans) if start <= s and e <= end) for ids, spans in ((a, at), (b, bt))]
        groups.append("|".join(inside))
        start = end
    return a, b, ";".join(groups), links


@pytest.mark.parametrize("share", [alignment.FREQUENT_SHARE, 0.01, 1.0])
def test_links_match_all_pairs(spark, libraries, monkeypatch, share):
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", share)
    docs = spark.createDataFrame([(i if i != 3 else 2, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, n_a int")
    aligned = [by_all_pairs(t, libraries) for t in TEXTS]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    most: dict = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    wanted = [(2 if i == 3 else i, len(a), len(b), groups.count(";") + bool(groups), len(links),
               sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), groups and sha256(groups.encode()).hexdigest())
              for i, (a, b, groups, links) in enumerate(aligned)]
    got = alignment.align_tokenizers(docs, bpe.read_vocabulary(), alignment.read_piece_model())
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_galloping_finds_what_a_scan_finds():
    draw = random.Random(2)
    for _ in range(2000):
        total = draw.randint(1, 60)
        short, long = (sorted({total, *draw.sample(range(1, total + 1), draw.randint(0, total))}) for _ in range(2))
        assert alignment.gallop(short, long) == [next(i for i, e in enumerate(long) if e >= end) for end in short]


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, bpe.read_vocabulary(), alignment.read_piece_model()).collect() == []
