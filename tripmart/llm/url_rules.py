"""URL filter: rules indexed by their rarest literal token.

A rule is a regular expression plus the literal tokens that any URL it matches
must carry.  Each rule is filed under the one of its tokens that the fewest
URLs hold; a URL fetches only the rules filed under its own tokens, and only
those run as regular expressions.  Everything is joins and grouping.

Matching works on the URL's host (A-Z lower-cased) followed by the rest of the
URL after the host.  A null URL or one without ``://`` has an empty host and path
and matches no rule.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import fresh, replace_columns

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "name string, pattern string, literals array<string>, verdict string, site boolean"


@dataclass(frozen=True)
class UrlRule:
    """``literals`` are whole alphanumeric runs found in every URL that matches."""

    name: str
    pattern: str
    literals: tuple[str, ...]
    verdict: str
    site: bool = False


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains, and the paths that start with ``path``."""
    whole = re.findall(r"[A-Za-z0-9]+", host) + re.findall(r"(?<![A-Za-z0-9])[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)
    pattern = rf"^(?:[^/?#]*\.)?{re.escape(host)}{re.escape(path)}"
    return UrlRule(host + path, pattern, tuple(whole), verdict, site=True)


def word_rule(word: str, verdict: str) -> UrlRule:
    """A rule for URLs with a word between delimiters, in the host or behind it."""
    return UrlRule(word, rf"(?<![A-Za-z0-9]){re.escape(word)}(?![A-Za-z0-9])", (word,), verdict)


#: Pages that hold forms, listings or adult content rather than prose.
DEFAULT_RULES = tuple(
    word_rule(w, "block") for w in ("login", "signup", "logout", "cart", "checkout", "casino", "porn", "xxx", "torrent", "pills")
)


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule, pattern and verdict to each row.

    Site rules outrank word and pattern rules; among either the longest name
    wins, ties to the larger name.  ``rule`` names the site rule that decided,
    ``pattern`` the other rule; both are null where ``default`` stands.  Input
    columns with the added names are replaced.  Repeated rows stay repeated.
    """
    spark = pages.sparkSession
    source = F.col(f"`{url}`")
    tokens = (
        pages.select(source.alias("url")).where("url is not null").distinct()
        .select("url", F.concat(host_of(F.col("url")), F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)$", 1)).alias("target"))
        .where("target != ''")
        .select("url", "target", F.explode(F.array_distinct(F.concat(
            F.split("target", "[^A-Za-z0-9]+"), F.array(F.lit(""))))).alias("token"))
    )
    known = spark.createDataFrame([(r.name, r.pattern, list(r.literals) or [""], r.verdict, r.site) for r in rules], RULE_SCHEMA)
    filed = known.select("*", F.explode("literals").alias("token"))
    counts = tokens.join(filed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    index = (
        filed.join(counts, "token", "left")
        .groupBy("name", "pattern", "verdict", "site")
        .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
    )
    key, best = fresh(pages, "judged_url", "best_rule")
    found = (
        tokens.join(index, "token").where("target rlike pattern")
        .groupBy(F.col("url").alias(key))
        .agg(F.max(F.struct("site", F.length("name").alias("length"), "name", "verdict")).alias(best))
    )
    joined = pages.join(found, source == F.col(key), "left")
    winner = F.col(best)
    return replace_columns(
        joined,
        host=host_of(source), path=path_of(source),
        rule=F.when(winner["site"], winner["name"]), pattern=F.when(~winner["site"], winner["name"]),
        verdict=F.coalesce(winner["verdict"], F.lit(default)),
    ).drop(key, best)
