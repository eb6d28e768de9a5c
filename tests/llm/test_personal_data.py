"""Personal data against the patterns that define its basic kinds."""
import hashlib
import random
import re

from tillroll.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made up for the test, as is everything that looks like personal data here.
PIECES = ["ann.b", "@", "mail7.example.com", ".", "+", "1", "25", "256", "0300", " ", "-", "4111 1111 1111 1111", "4000000000000002",
          "+1 (183) 555-1276", "10.0.0.1", "..", "é", "漢", "x", "_%", "(", ")", "\n", "²", "TOKEN = ", "://"]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def by_patterns(text):
    checks = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
              "card": lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
              "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15}
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if checks[kind](m.group())]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_basic_kinds_equal_their_patterns():
    draw = random.Random(8)
    for _ in range(20_000):
        text = "".join(draw.choice(PIECES) for _ in range(draw.randint(0, 14)))
        found = [s for s in personal_data.find_spans(text) if s[0] in PATTERNS]
        assert found == by_patterns(text), text


def test_cues_lead_to_the_bounds_of_secrets_logins_and_accounts():
    cases = {'TOKEN = "84f85083df6ea7c0ab"!!': ("secret", "84f85083df6ea7c0ab"), "é password: hunter2hunter2 ": ("secret", "hunter2hunter2"),
             "see https://ann:pw1@host.example/x": ("login", "ann:pw1"), "IBAN DE89 3704 0044 0532 0130 00 is mine": ("account", "DE89 3704 0044 0532 0130 00"),
             "IBAN DE88 3704 0044 0532 0130 00": None, "account no. 12345678, thanks": ("account", "12345678"),
             "token of thanks, secretly": None, "http://example.com/a@b": None, "on account of 1234567 reasons": None}
    for text, wanted in cases.items():
        added = [(kind, text[a:b]) for kind, a, b in personal_data.find_spans(text) if kind not in PATTERNS]
        assert added == ([wanted] if wanted else []), text


def test_report_counts_and_digests(spark):
    texts = [None, "", "a" * 4_000 + " x@y.zz 10.0.0.1 +49 (30) 123-4567", "4111 1111 1111 1111 and 10.0.0.1", "4111 1111 1111 1111 and 10.0.0.1"]
    docs = spark.createDataFrame([(i if i < 4 else None, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, found string, spans int")
    got = personal_data.report_personal_data(docs)
    for row, text in zip(sorted(got.collect(), key=lambda r: (r.doc_id is None, r.doc_id)), texts):
        spans = by_patterns(text or "")
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        assert row.spans == listed and row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert personal_data.report_personal_data(docs.limit(0)).count() == 0
