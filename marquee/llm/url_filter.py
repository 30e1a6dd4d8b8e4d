"""URL filtering by an index of rare literal tokens.

Every rule is a regular expression over a URL's address (host, then path) that can
only match where certain literal tokens occur.  The rule is filed under the rarest
of them.  A URL fetches the rules filed under its own tokens, and only those run
their expressions, so the cost per URL hardly depends on the number of rules.

The index is a literal in the plan: an array of buckets addressed by the token's
CRC-32.  Nothing is shuffled, so a host holding a third of all URLs costs no more
than any other.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_text_table

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_INDEX = (
    "array<array<struct<token:string,pattern:string,listed:boolean,weight:int,name:string,"
    "verdict:string>>>"
)


@dataclass(frozen=True)
class SiteRule:
    """Judges a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        end = re.escape(self.path) if self.path else r"(?=/|\z)"
        return rf"\A(?:[^/]*\.)?{re.escape(self.host)}{end}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that a matching address must hold; the path may end inside one."""
        literal = self.name if self.path else self.host + "/"
        return [t for t in re.split("[^a-z0-9]+", literal.lower())[:-1] if t]


@dataclass(frozen=True)
class PatternRule:
    """Judges addresses that match ``pattern``; each of them holds all ``tokens``."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str = BLOCK


SITE_RULES = (
    SiteRule("org", "/", ALLOW),
    SiteRule("example.org", "/es/", BLOCK),
    SiteRule("example.org", "/en/1", BLOCK),
    SiteRule("com", "/fr/", ALLOW),
    SiteRule("com", "/de/", BLOCK),
)

# Kinds of sites that crawls for training text leave out.
SPAM_RULES = (
    PatternRule("casino", r"(?:\A|[.-])casino[.-]", ("casino",)),
    PatternRule("poker", r"(?:\A|[.-])(?:online-)?poker[.-]", ("poker",)),
    PatternRule("betting", r"(?:\A|[.-])(?:sports?-)?betting[.-]", ("betting",)),
    PatternRule("pills", r"(?:\A|[.-])(?:cheap|buy|diet)-pills[.-]", ("pills",)),
    PatternRule("pharmacy", r"(?:\A|[.-])(?:online|cheap)-pharmacy[.-]", ("pharmacy",)),
    PatternRule("replica", r"(?:\A|[.-])replica-(?:watch|watches|bags)[.-]", ("replica",)),
    PatternRule("loans", r"(?:\A|[.-])(?:payday|quick|instant)-loans?[.-]", ()),
    PatternRule("adult", r"(?:\A|[.-])(?:xxx|porn|sex-cams?)[.-]", ()),
    PatternRule("session", r"/(?:login|signin|logout|cart|checkout)(?:[/.]|\z)", ()),
)


def url_host(url: Column) -> Column:
    """The host after the first ``://`` with A-Z lower-cased; empty without one."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))


def _tokens(address: Column) -> Column:
    """Distinct tokens of an address, and the empty token of rules that have none."""
    return F.array_distinct(F.concat(F.split(F.lower(address), "[^a-z0-9]+"), F.array(F.lit(""))))


def _rule_index(rules: Sequence[SiteRule | PatternRule], counts: dict[str, int]) -> list[list[dict]]:
    buckets: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        listed = isinstance(rule, SiteRule)
        buckets[zlib.crc32(token.encode()) % len(buckets)].append(
            {"token": token, "pattern": rule.pattern, "listed": listed,
             "weight": len(rule.name) if listed else 0, "name": rule.name, "verdict": rule.verdict}
        )
    return buckets


def token_counts(urls: DataFrame, url: str, rules: Sequence[SiteRule | PatternRule]) -> dict[str, int]:
    """How many URLs hold each token of the rules: one number per rule token."""
    known = sorted({t for r in rules for t in r.tokens})
    address = F.concat(url_host(F.col(url)), url_path(F.col(url)))
    found = F.array_intersect(_tokens(address), F.array(*[F.lit(t) for t in known]).cast("array<string>"))
    rows = urls.select(F.explode(found).alias("token")).groupBy("token").count().collect()
    return {r["token"]: r["count"] for r in rows}


def judge_urls(
    urls: DataFrame,
    url: str = "url",
    rules: Sequence[SiteRule | PatternRule] = SITE_RULES + SPAM_RULES,
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` to each row.

    Of the site rules that fit, the longest decides and is named in ``rule``.
    Without one, a fitting pattern rule decides and is named in ``pattern``; else
    the verdict is ``default``.  Among equals the greater name wins.  A null URL, or
    one without ``://``, has an empty host and path.  Columns of the input with one
    of the five names are replaced; repeated rows are judged alike.
    """
    buckets = _rule_index(rules, token_counts(urls, url, rules))
    index = F.from_json(F.lit(json.dumps(buckets)), _INDEX)
    host, path = url_host(F.col(url)), url_path(F.col(url))
    address = F.coalesce(F.concat(host, path), F.lit(""))

    def filed(token: Column) -> Column:
        bucket = F.element_at(index, (F.crc32(token) % len(buckets)).cast("int") + 1)
        return F.filter(bucket, lambda r: r["token"] == token)

    candidates = F.flatten(F.transform(_tokens(address), filed))
    fitting = F.filter(candidates, lambda r: F.regexp_like(address, r["pattern"]))
    best = F.array_max(
        F.transform(fitting, lambda r: F.struct(r["listed"], r["weight"], r["name"], r["verdict"]))
    )
    return urls.withColumns(
        {
            "host": F.coalesce(host, F.lit("")),
            "path": F.coalesce(path, F.lit("")),
            "rule": F.when(best["listed"], best["name"]),
            "verdict": F.coalesce(best["verdict"], F.lit(default)),
            "pattern": F.when(~best["listed"], best["name"]),
        }
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every crawled page."""
    pages = read_text_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "pattern")
