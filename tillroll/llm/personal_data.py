"""Personal data in texts, found by expanding anchors.

One pass of an Aho-Corasick automaton finds the few places where personal data
can lie: at-signs, plus signs, digits, schemes and words that announce a
secret or an account. From each anchor a small parser moves outwards to the
exact bounds and checks what it has found. Text without anchors costs nothing
but that pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret", "account")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey", "api-key", "access_key")
ACCOUNT_CUES = ("iban", "account", "acct")
SPANS = "array<struct<kind: string, start: int, end: int>>"

DIGIT = frozenset("0123456789")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+").match
ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)").match
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++").match
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").match
CREDENTIALS = re.compile(r"://([^\s/?#@:\"'<>]++:[^\s/?#@\"'<>]++)@[A-Za-z0-9\[]").match
# A value after its cue: at least 12 characters without blanks, some of them digits.
SECRET = re.compile(r"[\"']?\s{0,3}(?:=|:|=>)\s{0,3}[\"']?([A-Za-z0-9+/_.~-]{12,}+)").match
ACCOUNT = re.compile(r"(?: ?(?:no\.?|number|nr\.?|#))?\s{0,3}[:=#]?\s{0,3}([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}+|[0-9]{6,17}+)(?![A-Za-z0-9])").match


def passes_luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, makes the digit sum a multiple of ten."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def iban_length(text: str) -> int:
    """The length of the longest run of whole groups that is an international account number, or 0."""
    for end in [i for i in range(len(text), 0, -1) if text[i:i + 1] in ("", " ")]:
        compact = text[:end].replace(" ", "")
        if 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1:
            return end
    return 0


def only_digits(text: str) -> str:
    return text.translate({ord(c): None for c in " ().+-"})


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """Finds every anchor with the group it belongs to and its length."""
    automaton = ahocorasick.Automaton()
    groups = {"email": "@", "phone": "+", "number": "0123456789", "login": ["://"], "secret": SECRET_CUES, "account": ACCOUNT_CUES}
    for group, words in groups.items():
        for word in words:
            automaton.add_word(word, (group, len(word)))
    automaton.make_automaton()
    return automaton


class Spans:
    """The spans found in one text; a kind never overlaps itself."""

    def __init__(self, text: str):
        self.text = text
        self.found: list[tuple[int, int, int]] = []
        self.free = dict.fromkeys(KINDS, 0)
        self.tried = 0

    def add(self, kind: str, start: int, end: int, valid: bool = True) -> None:
        """Take a match; one that fails its check is dropped but still uses up its text."""
        self.free[kind] = end
        if valid:
            self.found.append((start, KINDS.index(kind), end))

    def email(self, at: int, _: int) -> None:
        start, least = at, self.free["email"]
        while start > least and self.text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN(self.text, at)):
            self.add("email", start, domain.end())

    def phone(self, at: int, _: int) -> None:
        if found := PHONE(self.text, at):
            self.add("phone", at, found.end(), 9 <= len(only_digits(found.group())) <= 15)

    def number(self, at: int, _: int) -> None:
        if at < self.tried:
            return
        if at >= self.free["ip"] and (address := ADDRESS(self.text, at)):
            self.add("ip", at, address.end(), all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in address.groups()))
        if at >= self.free["card"] and (run := DIGITS(self.text, at)):
            digits = only_digits(run.group())
            self.add("card", at, run.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
        # Whatever begins inside a run of digits has been tried from its first one.
        self.tried = at + 1
        while self.text[self.tried:self.tried + 1] in DIGIT:
            self.tried += 1

    def login(self, at: int, _: int) -> None:
        if at >= self.free["login"] and (found := CREDENTIALS(self.text, at)):
            self.add("login", *found.span(1))

    def secret(self, at: int, length: int) -> None:
        if at >= self.free["secret"] and (found := SECRET(self.text, at + length)):
            self.add("secret", *found.span(1), any(c in DIGIT for c in found[1]))

    def account(self, at: int, length: int) -> None:
        if at >= self.free["account"] and (found := ACCOUNT(self.text, at + length)):
            length = len(found[1]) if found[1][0] in DIGIT else iban_length(found[1])
            self.add("account", found.start(1), found.start(1) + length, length > 0)


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of all personal data, by start and then by kind."""
    if not text:
        return []
    spans = Spans(text)
    # Cues are found in any case; only ASCII letters change, so places stay the same.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    for last, (group, length) in anchors().iter(lowered):
        getattr(spans, group)(last - length + 1, length)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans.found)]


def personal_spans(text: Column) -> Column:
    """The personal data in a text: an array of ``kind``, ``start`` and ``end``, empty for a null text."""
    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in find_spans(t)] for t in texts], dtype=object)

    return find(text)


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report_personal_data(docs: DataFrame) -> DataFrame:
    """Counts, positions and a digest of the personal data in every whole text.

    Returns ``doc_id``, one count per basic kind, ``base_sha256`` (of the
    positions of the basic kinds) and ``spans`` (all positions as text). Null
    and empty texts have none; repeated rows and null ids are reported as they
    stand.
    """
    def of_kind(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return (docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
            .select("doc_id", *counts, F.sha2(span_list(of_kind(*BASE_KINDS)), 256).alias("base_sha256"),
                    span_list(F.col("found")).alias("spans")))
