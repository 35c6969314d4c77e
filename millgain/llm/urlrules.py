"""Allow and block rules for URLs, indexed by their rarest literal token.

A rule is a regular expression together with the literal tokens that any match
contains. Tokens are runs of a-z and 0-9 in the lower-cased URL. The index files
each rule under the token that is rarest among the URLs at hand; the tokens of a
URL fetch candidate rules, and only those run their expressions. Rules without a
literal token are tried on every URL.

Site rules such as ``example.com/en/`` fit a host, its subdomains and all paths
that begin with theirs; the longest one decides. Where none fits, a URL is
blocked if a word rule fits, else allowed. A URL that is null or has no ``://``
has an empty host and path and is allowed. Repeated rows are judged one by one,
and all columns of a page stay in ``row``, whatever their names. An empty table
gives an empty result.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALLOW, BLOCK = "allow", "block"
_TOKEN = re.compile("[a-z0-9]+")

#: Words that mark hosts of adverts, gambling, adult content, pills and spam; their plurals count too.
UNWANTED = (
    "ad", "adserver", "adservice", "advert", "banner", "clickbait", "popunder", "popup",
    "bet", "betting", "bookmaker", "casino", "gambling", "jackpot", "poker", "roulette",
    "adult", "camgirl", "escort", "hentai", "nude", "porn", "porno", "xxx",
    "cialis", "pill", "steroid", "viagra",
    "malware", "phishing", "spam", "warez",
)


@dataclass(frozen=True)
class Rule:
    """``name`` is set for site rules, whose length ranks them; word rules have none."""

    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    name: str | None = None


def site_rule(site: str, verdict: str) -> Rule:
    """Rule for a host and path such as ``example.com/en/``."""
    host, slash, path = site.partition("/")
    # The last token may go on in the URL, unless the rule ends in a separator.
    whole = re.sub("[a-z0-9]+$", "", site.lower()) if slash else site.lower()
    return Rule(rf"(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path) if slash else '(?:/|$)'}", verdict,
                tuple(_TOKEN.findall(whole)), site)


def word_rule(word: str, verdict: str = BLOCK) -> Rule:
    """Rule for a word between separators anywhere in the host."""
    return Rule(rf"(?i:[^/]*(?<![a-z0-9]){re.escape(word)}(?![a-z0-9]))", verdict, tuple(_TOKEN.findall(word.lower())))


def unwanted_hosts(words: Iterable[str] = UNWANTED) -> list[Rule]:
    """Rules that block hosts with one of the words or its plural."""
    return [word_rule(word + ending) for word in words for ending in ("", "s")]


def rule_index(rules: Iterable[Rule], frequency: dict[str, int]) -> tuple[dict[str, list[Rule]], list[Rule]]:
    """Rules by their rarest token, and the rules without one."""
    filed, always = defaultdict(list), []
    for rule in rules:
        if rule.tokens:
            filed[min(rule.tokens, key=lambda token: (frequency.get(token, 0), token))].append(rule)
        else:
            always.append(rule)
    return dict(filed), always


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lowered, and path; both empty for a URL without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1))


def _judged(filed: dict[str, list[Rule]], always: list[Rule]):
    compiled = {rule: re.compile(rule.pattern, re.S) for rules in (*filed.values(), always) for rule in rules}

    def judge(places: pa.Array) -> pa.Array:
        names, verdicts = [], []
        for place in places.to_pylist():
            candidates = [r for token in set(_TOKEN.findall(place.lower())) for r in filed.get(token, ())] + always
            fitting = [rule for rule in candidates if compiled[rule].match(place)]
            best = max((r for r in fitting if r.name), key=lambda r: len(r.name), default=None)
            names.append(best and best.name)
            verdicts.append(best.verdict if best else BLOCK if any(r.verdict == BLOCK for r in fitting) else ALLOW)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                                          ["rule", "verdict"])
    return judge


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` as struct ``row``, with host, path, the site rule that decided (or null) and the verdict."""
    rules = list(rules)
    host, path = host_and_path(F.col("row")[url_col])
    placed = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row")).select(
        "row", host.alias("host"), path.alias("path"))
    place = F.concat("host", "path")
    tokens = sorted({token for rule in rules for token in rule.tokens})
    counts = (placed.select(F.explode(F.array_distinct(F.split(F.lower(place), "[^a-z0-9]+"))).alias("token"))
              .filter(F.col("token").isin(tokens)).groupBy("token").count())
    frequency = {row["token"]: row["count"] for row in counts.collect()}  # one row per token of the rules at most
    judge = F.arrow_udf(_judged(*rule_index(rules, frequency)),
                        T.StructType().add("rule", T.StringType()).add("verdict", T.StringType()))
    return placed.withColumn("judged", judge(place)).select("row", "host", "path", "judged.*")
