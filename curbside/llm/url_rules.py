"""Allow and block rules for URLs, looked up by their rarest word.

A rule is a regular expression that can only match a URL which holds certain
literal words.  Each rule is indexed under the one of its words that fewest
URLs hold, as counted over the whole table.  A URL's words fetch the rules
worth trying, so most URLs run no expression at all, however many rules there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import read_table

_WORD = re.compile("[A-Za-z0-9]+")
_PARTS = re.compile("://([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(65, 91)}


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in a URL's host and path; ``words`` are whole words of every URL it matches."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: bool


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host and its subdomains and paths that start alike, as ``example.net/en/``."""
    words = [m for m in _WORD.finditer(site)]
    whole = tuple(m[0] for m in words if m.end() < len(site))  # the last may go on in the URL
    return UrlRule(site, verdict, r"^(?:[^/]*\.)?" + re.escape(site), whole, True)


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for URLs with a certain word, in any case, anywhere in host or path."""
    return UrlRule(word, verdict, rf"(?i)(?<![A-Za-z0-9]){re.escape(word)}(?![A-Za-z0-9])", tuple(_WORD.findall(word)), False)


#: Most rules that are sent to every task.
MOST_RULES = 1_000_000


def read_rules(table: DataFrame) -> list[UrlRule]:
    """Rules from rows of ``verdict`` (allow or block), ``kind`` (site or word) and ``name``.

    Repeated rows count once; rows with a null or an empty name, or of another kind or
    verdict, are left out.  More than ``MOST_RULES`` rules are an error.
    """
    rows = (table.select("verdict", "kind", "name").distinct().where("verdict in ('allow', 'block') and name <> ''")
            .where(F.col("kind").isin("site", "word")).limit(MOST_RULES + 1).collect())
    if len(rows) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} URL rules")
    return [(site_rule if r["kind"] == "site" else word_rule)(r["verdict"], r["name"]) for r in rows]


#: Words of hosts and paths that hold advertising, adult or gambling pages.
UNWANTED = tuple(word_rule("block", w) for w in ("ads", "adserver", "banner", "casino", "escort", "porn", "tracker", "xxx"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty if there is no ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    Of site rules that match, the longest name wins and is named in ``rule``.
    Otherwise the first matching word rule by name gives the verdict, else
    ``default``, and ``rule`` is null.  Null and odd URLs have an empty host
    and path.  Columns of ``pages`` with one of these four names are replaced.
    """
    rules = sorted(rules, key=lambda r: (not r.site, -len(r.name), r.name, r.verdict))
    words = sorted({w.lower() for rule in rules for w in rule.words})
    # one row for each word of a rule, whatever the number of URLs
    held = (pages.select(F.explode(F.array_distinct(F.split(F.lower(F.col(column)), "[^a-z0-9]+"))).alias("word"))
            .where(F.col("word").isin(words)).groupBy("word").count().collect())
    count = {row["word"]: row["count"] for row in held}
    index: dict[str, list[int]] = {}
    for i, rule in enumerate(rules):
        index.setdefault(min(map(str.lower, rule.words), key=lambda w: (count.get(w, 0), w), default=""), []).append(i)
    patterns = [re.compile(rule.pattern) for rule in rules]

    def judge(url: str | None) -> tuple:
        host, path = split_url(url)
        place = host + path
        candidates = sorted({i for word in {"", *_WORD.findall(place.lower())} for i in index.get(word, ())})
        rule = next((rules[i] for i in candidates if patterns[i].search(place)), None)
        return host, path, rule.name if rule and rule.site else None, rule.verdict if rule else default

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(u) for u in urls], columns=["host", "path", "rule", "verdict"], dtype=object)

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.select(*kept, judged(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias("_judged")).select(*kept, "_judged.*")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``pages`` with its URL's host, path, deciding site rule and verdict."""
    rules = [site_rule("block", "net/"), site_rule("allow", "example.net/en/"),
             site_rule("block", "example.com/de/"), site_rule("allow", "org/fr/")]
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), [*rules, *UNWANTED]).drop("url")
