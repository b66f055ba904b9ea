"""Personal data in free text: found, scored and redacted.

Regular expressions propose spans, checksums and length rules confirm them,
and words nearby raise or lower the score.  Kinds that a rule can confirm
(e-mail and network addresses, card and phone numbers) are always reported;
weaker kinds only from :data:`THRESHOLD`.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import read_table

#: Always reported, in the order that breaks ties of position.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")
#: Score from which kinds beyond the base ones are reported.
THRESHOLD = 0.5
#: Score without context, the characters before a span that count as context,
#: and words there that speak for a kind.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
CONTEXT = 40
SUPPORT = {
    "email": r"mail|contact|write", "ip": r"\bip\b|address|host|server", "card": r"card|credit|visa|pay",
    "phone": r"phone|tel|call|mobile|fax", "iban": r"iban|account|bank", "national_id": r"ssn|social|security|identity",
}
_SUPPORT = {kind: re.compile(words, re.IGNORECASE) for kind, words in SUPPORT.items()}
#: Words that speak against any kind: the digits are some other number.
_AGAINST = re.compile(r"isbn|version|order no|invoice|example", re.IGNORECASE)

# An address is found from its @, and digits only from where their run begins,
# so that long runs of letters or digits are read once.
_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_ALPHANUMERIC = _LOCAL - frozenset("._%+-")
#: Characters of an IBAN by country, without spaces.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC"}.items() for country in countries.split()}
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """The check rule of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str):
    free = 0
    for match in _AT.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            free = match.end()
            yield start, free


def _ibans(text: str):
    """Account numbers; capitals and digits around them may look like a part of them.

    The country's length is tried first, then every other end of a word, the
    farthest first, as new countries join.
    """
    free = 0
    for match in _IBAN.finditer(text):
        start, run = match.start(), match[1]
        if start < free:
            continue
        ends = []
        for k in range(15, len(run) + 1):
            if run[k - 1] != " " and text[start + k:start + k + 1] not in _ALPHANUMERIC:
                account = run[:k].replace(" ", "")
                if len(account) >= 15 and mod_97(account):
                    ends.append((len(account) == IBAN_LENGTHS.get(run[:2]), start + k))
        if ends:
            free = max(ends)[1]
            yield start, free


def _proposals(text: str):
    """Spans that pass their kind's own rule."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m.groups()]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            yield "phone", m.start(), m.end()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end()


def find_spans(text: str | None) -> list[Span]:
    """Personal data in one text, by position; places count code points, ends are exclusive."""
    spans = []
    for kind, start, end in _proposals(text or ""):
        near = text[max(0, start - CONTEXT):start]
        score = START_SCORE[kind] + 0.3 * bool(_SUPPORT[kind].search(near)) - 0.3 * bool(_AGAINST.search(near))
        if kind in BASE_KINDS or score >= THRESHOLD:
            spans.append(Span(kind, start, end, round(min(max(score, 0.0), 1.0), 2)))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str | None) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping ones, the first names it."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, done, until = [], 0, -1
    for span in spans:
        if span.start >= until:
            parts += [text[done if until < 0 else until:span.start], f"<{span.kind.upper()}>"]
        until = max(until, span.end)
    return "".join(parts) + text[until:]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    ``kind``, ``start``, ``end`` and ``score`` by position.  A null or empty
    text has none.  Repeated rows and null ids stay as they are.
    """
    @F.pandas_udf("array<struct<kind: string, start: int, end: int, score: double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [s._asdict() for s in find_spans(text)])

    return docs.select("doc_id", spans(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced by its kind; nulls stay null."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn("text", redacted("text"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all ``documents``: counts per kind, the spans, and a digest of the confirmed kinds."""
    found = find_personal_data(read_table(spark, root, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    confirmed = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(number, BASE_KINDS), F.sha2(written(confirmed), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
