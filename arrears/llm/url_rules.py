"""URL filter: pattern rules found by their rarest literal token.

A rule is a host, a slash and the start of a path, such as ``example.com/ads/``.
It fits the host and all its subdomains; ``*`` in the path stands for any
characters.  Each rule is filed under the one of its literal tokens that occurs in
the fewest URLs.  A URL's tokens fetch the rules filed under them, and only those
run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import read_table

TOKEN = r"[^./\-_]+"

#: The rules of the pages job, as (verdict, rule).
PAGE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


@dataclass(frozen=True)
class Rule:
    verdict: str
    text: str

    @cached_property
    def pattern(self) -> re.Pattern:
        """Matches host + path."""
        host, _, path = self.text.partition("/")
        below = r"(?:[^/]*\.)?" if host else "[^/]*"
        return re.compile(below + re.escape(host.lower()) + "/" + ".*".join(map(re.escape, path.split("*"))), re.DOTALL)

    @cached_property
    def tokens(self) -> set[str]:
        """The tokens that a URL must hold whole if the rule fits it."""
        host, _, path = self.text.partition("/")
        whole = re.findall(rf"(?<![^./\-_]){TOKEN}(?=[./\-_])", "/" + path)
        return {*re.findall(TOKEN, host.lower()), *(t for t in whole if "*" not in t)}


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(urls: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """In how many rows of (host, path) each of the rules' tokens occurs.

    Counted over all rows; the result has one entry for each of the rules' tokens.
    """
    wanted = sorted(set().union(*(r.tokens for r in rules)))
    tokens = F.array_distinct(F.regexp_extract_all(F.concat_ws("/", "host", "path"), F.lit(f"({TOKEN})"), 1))
    found = urls.select(F.explode(F.array_intersect(tokens, F.lit(wanted).cast("array<string>"))).alias("token"))
    return {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}


def judge(urls: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Add the ``rule`` that decides each row of (host, path) and its ``verdict``.

    Of the fitting rules the longest wins, and of equally long ones the first
    given.  A row that no rule fits, such as one with an empty or null host, gets a
    null rule and the ``default``.  Columns already named ``rule`` or
    ``verdict`` are replaced; all others are kept.
    """
    counts = token_counts(urls, rules) if rules else {}
    filed: dict[str | None, list[Rule]] = defaultdict(list)
    for rule in sorted(rules, key=lambda r: -len(r.text)):
        filed[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)].append(rule)
    filed, place = dict(filed), {r: i for i, r in enumerate(sorted(rules, key=lambda r: -len(r.text)))}
    split = re.compile(TOKEN)

    def decide(url: str) -> str | None:
        fetched = [r for t in {None, *split.findall(url)} if t in filed for r in filed[t]]
        return next((r.text for r in sorted(fetched, key=place.get) if r.pattern.match(url)), None)

    @F.pandas_udf("string")
    def deciding(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            yield pd.Series([decide(h + p) for h, p in zip(hosts, paths, strict=True)], dtype=object)

    verdicts = {r.text: r.verdict for r in reversed(rules)}
    judged = urls.withColumn("rule", deciding(*[F.coalesce(F.col(c), F.lit("")) for c in ("host", "path")]))
    verdict = F.lit(default)
    if verdicts:
        known = F.create_map(*[F.lit(x) for pair in verdicts.items() for x in pair])
        verdict = F.when(F.col("rule").isNull(), default).otherwise(known[F.col("rule")])
    return judged.withColumn("verdict", verdict)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, with its host, path and the rule that decided."""
    pages = read_table(spark, folder, "pages")
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return judge(parts, [Rule(*r) for r in PAGE_RULES])
