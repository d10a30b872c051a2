"""Allowing and blocking URLs by rules that are indexed by their rarest token.

Running every pattern on every URL costs rules times URLs. But a pattern can
only match a URL that holds its literal tokens, so each rule is filed under the
one that is rarest among the URLs. The tokens of a URL then fetch the few rules
that could match, and only those run their regular expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflex.operators.joins import small


class Rule(NamedTuple):
    """``pattern`` runs on host and path together; ``name`` is empty for rules that only give a verdict."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for ``host``, its subdomains and all paths that start with ``path``."""
    tokens = re.findall("[a-z0-9]+", host)
    # The last part of the path may go on in the URL, so only what a slash ends is a token there.
    tokens += [x for x in re.findall("([A-Za-z0-9]+)(?=[^A-Za-z0-9])", path) if x == x.lower()]
    return Rule(host + path, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(tokens), verdict)


def topic_rule(*words: str) -> Rule:
    """A rule that blocks hosts with all ``words``, each a whole part of the name."""
    every = "".join(rf"(?=([^/]*[^a-z0-9/])?{re.escape(x)}([^a-z0-9]|$))" for x in words)
    return Rule("", f"^{every}", words, "block")


SITE_RULES = [
    site_rule("org", "/", "allow"),
    site_rule("example.org", "/es/", "block"),
    site_rule("example.org", "/en/1", "block"),
    site_rule("com", "/fr/", "allow"),
    site_rule("com", "/de/", "block"),
]

# Host names of gambling, adult, pharmacy, advertising and spam sites.
TOPIC_RULES = [
    *map(topic_rule, ("casino", "poker", "bets", "betting", "jackpot", "porn", "xxx", "adult", "escort")),
    *map(topic_rule, ("viagra", "cialis", "spam", "warez", "adserver", "doubleclick")),
    topic_rule("cheap", "pills"),
    topic_rule("ads", "track"),
]


def _lower(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: up to ``/``, ``?`` or ``#``, and then up to ``?`` or ``#``; else both empty."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    return _lower(F.regexp_extract(rest, "^[^/]*", 0)), F.regexp_extract(rest, "(?s)/.*$", 0)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(_lower(address), "[^a-z0-9]+"))


def judge_urls(pages: DataFrame, rules: list[Rule] | None = None, default: str = "allow") -> DataFrame:
    """The verdict on every row of ``pages`` (``page_id``, ``url``): allow or block.

    Of the named rules that fit, the one with the longest name decides and is
    returned as ``rule``. Without one, any other fitting rule that blocks does,
    else ``default``. A null URL or one without ``://`` has an empty ``host``
    and ``path`` and fits no rule. Repeated rows and URLs get a row each; other
    columns are ignored.
    """
    rules = SITE_RULES + TOPIC_RULES if rules is None else rules
    session = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    found = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    words = found.select(address.alias("address"), F.explode(_tokens(address)).alias("token"))
    literals = session.createDataFrame(
        [(i, token) for i, rule in enumerate(rules) for token in rule.tokens], "id int, token string"
    )
    # The counts are as few as the rules' tokens.
    common = words.join(F.broadcast(literals.select("token").distinct()), "token").groupBy("token").count().collect()
    count = {x["token"]: x["count"] for x in common}
    index = session.createDataFrame(
        [(min(x.tokens, key=lambda token: (count.get(token, 0), token)), *x) for x in rules],
        "token string, name string, pattern string, tokens array<string>, verdict string",
    ).drop("tokens")
    # Named rules first, then the longest; among the others those that block.
    best = F.max(F.struct(F.length("name"), F.col("verdict") == "block", "name", "verdict")).alias("best")
    fits = words.join(small(index), "token").where(F.expr("address rlike pattern")).groupBy("address").agg(best)
    return found.join(fits, address == fits["address"], "left").select(
        "page_id",
        "host",
        "path",
        F.nullif(F.col("best.name"), F.lit("")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
