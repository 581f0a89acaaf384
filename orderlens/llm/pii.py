"""Find personal data: patterns propose spans, checksums confirm, context adjusts the score.

Email addresses, IPv4 addresses, payment cards (Luhn) and international phone
numbers are always reported once their pattern and check hold.  Bank accounts
(mod 97), national identity numbers and credentials are added when their score,
moved by the words around them, reaches a threshold.

A pattern takes in numbers and upper-case words that stand next to what it looks
for.  If the whole then fails its check, every part of it that begins and ends with
a number or word of its own and passes the check is personal data too.  Cards and
phone numbers found that way are no base spans: they are reported and redacted, but
not counted.

Null text counts as empty and has no spans.  Positions are code points, the end
is exclusive.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructType

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "credential")
CONTEXT = 40
THRESHOLD = 0.6

DIGIT = re.compile("[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is tried from its first digit only: later starts fail or end alike.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]+")
# How cards are usually written: in groups of four, with the first digits of a card issuer.
CARD_LIKE = re.compile(r"(?=[3-6]|2(?:22[1-9]|2[3-9]|[3-6]|7[01]|720))[0-9]{4}([\x20-])(?:[0-9]{4}\1){2}[0-9]{4}")
FOUR_GROUPS = re.compile(r"[0-9]{4}(?:[\x20-][0-9]{4}){3}")
# An ordinary word, maybe with a hyphen, and the punctuation behind it.
WORD = re.compile(r"(?:[^\W\d_]?[^\W\d_A-Z]+|[A-Z]+)(?:['’-][^\W\d_]+)*[.,;:!?)]*")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
ASSIGNED = re.compile(r"[=:]\s{0,3}[\"']?([^\s\"']{8,})")
ACCESS_KEY = re.compile(r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])")

# Score of a confirmed match by kind, before its surroundings are read.
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.4, "credential": 0.4}
SUPPORT = {
    "email": r"mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|credit|payment",
    "phone": r"phone|call|tel\b|mobile|fax",
    "iban": r"iban|account|bank|transfer",
    "national_id": r"ssn|social security|identity|tax",
    "credential": r"passw|\bpwd|token|secret|api.?key",
}
SUPPORT = {kind: re.compile(words, re.IGNORECASE) for kind, words in SUPPORT.items()}
# Phrases that name the number right behind them as something else.
DOUBT = re.compile(
    r"\b(?:version|isbn|(?:order|invoice)\x20(?:no|nr|num|number)|example only)\b[\s.:=#\"'(]*\Z", re.IGNORECASE
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    base: bool


def luhn(digits: str) -> bool:
    """Whether the last digit confirms the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[-1::-2]) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number's check digits hold."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @: the name reaches left to the last match at most, the domain right."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _card_parts(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Valid cards between two positions: unbroken numbers, and rows of four-digit groups that are all cards.

    Up to three groups may be left over; in a longer row without such an order, as
    in a list of prices, four groups that happen to pass are no card.
    """
    numbers = [m.span() for m in DIGITS.finditer(text, start, end)]
    found = [(a, b) for a, b in numbers if 16 <= b - a <= 19 and luhn(text[a:b])]
    for of_four, row in itertools.groupby(numbers, key=lambda n: n[1] - n[0] == 4):
        row = list(row) if of_four else []
        for first in range(min(4, len(row) - 3)):
            cards = [(row[i][0], row[i + 3][1]) for i in range(first, len(row) - 3, 4)]
            left = len(row) - 4 * len(cards)
            if left < 4 and all(CARD_LIKE.fullmatch(text, *c) and luhn(re.sub("[^0-9]", "", text[slice(*c)])) for c in cards):
                found += cards
                break
    yield from sorted(found)


def _phone_parts(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Beginnings of a match, up to the end of a number, that are as long as a phone number."""
    count = 0
    for m in DIGITS.finditer(text, start, end):
        count += len(m[0])
        if count > 15:
            break
        if count >= 8:
            yield start, m.end()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts: from each possible start the whole match, or else the beginnings of it that hold."""
    done = 0
    for first in IBAN_START.finditer(text):
        m = IBAN.match(text, first.start()) if first.start() >= done else None
        if not m:
            continue
        ends = [m.end()] if mod97(m[0]) else [m.start() + k.start() for k in re.finditer(" ", m[0])]
        for end in ends:
            if end == m.end() or end - m.start() >= 15 and IBAN.fullmatch(text, m.start(), end) and mod97(text[m.start() : end]):
                yield m.start(), end
                done = end


def _proposed(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Confirmed matches of every kind, by kind and start, and whether each is a base span."""
    for start, end in _emails(text):
        yield "email", start, end, True
    if DIGIT.search(text):
        addresses = [
            m.span()
            for m in IP.finditer(text)
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))
        ]
        accounts = list(_accounts(text))
        for start, end in addresses:
            yield "ip", start, end, True
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span(), True
            elif len(digits) > 16:
                for start, end in _card_parts(text, *m.span()):
                    if not any(a <= start and end <= b for a, b in accounts):
                        yield "card", start, end, False
        for m in PHONE.finditer(text):
            count = len(DIGIT.findall(m[0]))
            if 8 <= count <= 15:
                yield "phone", *m.span(), True
            elif count > 15:
                limit = min((a for a, _ in addresses if m.start() < a < m.end()), default=m.end())
                for start, end in _phone_parts(text, m.start(), limit):
                    yield "phone", start, end, False
        for start, end in accounts:
            yield "iban", start, end, False
        for m in NATIONAL_ID.finditer(text):
            yield "national_id", *m.span(), False
    found = {m.span() for m in ACCESS_KEY.finditer(text)}
    found |= {
        m.span(1)
        for m in ASSIGNED.finditer(text)
        if SUPPORT["credential"].search(text, max(0, m.start() - 20), m.start())
        and (m[0][0] == "=" or not WORD.fullmatch(m[1]))
    }
    for start, end in sorted(found):
        yield "credential", start, end, False


def find_spans(text: str | None) -> list[Span]:
    """All personal data in a text, in the order of ``KINDS`` and position."""
    spans = []
    for kind, start, end, base in _proposed(text or ""):
        around = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
        supported = bool(SUPPORT[kind].search(around))
        doubted = not (kind == "credential" and supported) and DOUBT.search(text[max(0, start - CONTEXT) : start])
        score = PRIOR[kind] + 0.3 * supported - 0.3 * bool(doubted)
        if kind == "credential" and text.startswith("AKIA", start):
            score += 0.4
        if kind == "card" and FOUR_GROUPS.fullmatch(text, start, end) and not CARD_LIKE.fullmatch(text, start, end):
            score = 0.0
        score = round(min(1.0, max(0.0, score)), 2)
        if kind in BASE_KINDS or score >= THRESHOLD:
            spans.append(Span(kind, start, end, score, base))
    return spans


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one.

    Four years or prices in a row that happen to pass as a card have no score and stay.
    """
    spans = sorted((s for s in find_spans(text) if s.score), key=lambda s: (s.start, -s.end))
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


SPAN_TYPE = (
    StructType()
    .add("kind", StringType())
    .add("start", IntegerType())
    .add("end", IntegerType())
    .add("score", DoubleType())
    .add("base", BooleanType())
)


@F.pandas_udf(ArrayType(SPAN_TYPE))
def personal_spans(texts: pd.Series) -> pd.Series:
    """Column form of ``find_spans``."""
    return texts.map(lambda t: [s._asdict() for s in find_spans(t)])


@F.pandas_udf(StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Column form of ``redact``."""
    return texts.map(redact)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def pii_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base spans of each kind, a digest of them, and all spans as text."""
    found = docs.select("doc_id", personal_spans(F.coalesce("text", F.lit(""))).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    counts = [
        F.size(F.filter("found", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
        for kind in BASE_KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans")
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents in their own columns, personal data replaced."""
    changed = docs.withColumn("text", redacted("text"))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed
