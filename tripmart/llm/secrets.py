"""Secrets in texts, and who else has them.

Patterns find candidates.  The corpus then tells how many repositories and owners hold the
same value: an example from a manual is copied widely, a live credential belongs to one owner.
Long keys that no pattern names count as secrets only if they look random and few
owners hold them.  Values leave the texts as hashes only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import fresh, replace_columns, written


@dataclass(frozen=True)
class Kind:
    """A pattern; ``value`` is the group that holds the secret, ``least`` its shortest length."""

    name: str
    pattern: str
    value: int = 0
    least: int = 0
    #: Whether a match is a secret only if it looks live.
    only_live: bool = False


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", "AKIA[A-Z0-9]{16,}"),
    Kind("hex", "[0-9a-f]{24,}"),
    Kind("key", "[A-Za-z0-9+/_=-]{24,}", only_live=True),
)

#: Values that more owners than this hold are copied examples.
FEW_OWNERS = 2
#: A value that at least one in this many candidates holds is joined by broadcast, so there are no more of them than this.
COMMON = 10_000


def matches(text: Column, rank: int, kind: Kind) -> Column:
    """All matches of a kind in order: the length of the text before each since the last one, and what is known of its value."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)

    def described(match: Column, i: Column) -> Column:
        value = F.regexp_extract(match, kind.pattern, kind.value) if kind.value else match
        random = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(value, ""))) >= 10)
        return F.struct(
            F.lit(rank).alias("rank"), i.alias("place"), F.length(between[i]).cast("long").alias("gap"), F.length(match).cast("long").alias("length"),
            (F.length(value) >= kind.least).alias("valid"), random.alias("random"), F.sha2(value, 256).alias("hash"))

    return F.when(text.rlike(kind.pattern), F.transform(found, described))


def candidates(rows: DataFrame, row: str, found: str, owner: str, repository: str) -> DataFrame:
    """One row per valid match: row, owner, repository, rank, start, end, random and hash."""
    each = rows.select(F.col(row).alias("row"), F.col(owner).alias("owner"), F.col(repository).alias("repository"), F.explode(found).alias("m")).select("row", "owner", "repository", "m.*")
    before = Window.partitionBy("row", "rank").orderBy("place")
    ends = each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before)).withColumn("start", F.col("end") - F.col("length"))
    return ends.where("valid").select("row", "owner", "repository", "rank", "start", "end", "random", "hash")


def ownership(found: DataFrame) -> DataFrame:
    """For each hash: matches, distinct repositories and distinct owners.  A repository belongs to its owner."""
    return (
        found.groupBy("hash", "owner", "repository").agg(F.count("*").alias("matches"))
        .groupBy("hash", "owner").agg(F.sum("matches").alias("matches"), F.count("*").alias("repositories"))
        .groupBy("hash").agg(F.sum("matches").alias("matches"), F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )


def with_ownership(found: DataFrame) -> DataFrame:
    """The matches with the figures of their hash; no join gathers a common value in one task."""
    known = written(ownership(found), "secret_owners")
    least = (known.agg(F.sum("matches")).first()[0] or 0) / COMMON
    common, rare = known.where(F.col("matches") >= least), known.where(F.col("matches") < least)
    first = found.join(F.broadcast(common.withColumn("common", F.lit(True))), "hash", "left")
    return first.where("common").drop("common").unionByName(first.where("common is null").select(*found.columns).join(rare, "hash"))


def scan_secrets(
    docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id", keep: list[str] | None = None,
    kinds: tuple[Kind, ...] = KINDS,
) -> DataFrame:
    """One row per input row: the kept columns and secrets (which replaces a column of this name).

    ``secrets`` lists start, end, kind, status, repositories and owners by start, then in the order of the kinds.  Characters are counted
    from 0 and the end is exclusive; matches of one kind don't overlap.  The status is ``copied`` if more than a few
    owners hold the value, else ``live`` if it looks random, else ``weak``.  Kinds that count only when live are left out
    otherwise, and where a match of another kind overlaps them.  Null and empty texts have no secrets; null owners count as one owner.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != "secrets"]
    row, found, own, home = fresh(docs, "secret_row", "secret_matches", "secret_owner", "secret_repository")
    lists = [F.coalesce(matches(F.col(f"`{text}`"), i, kind), F.array()) for i, kind in enumerate(kinds)]
    rows = written(docs.select(
        *[F.col(f"`{c}`") for c in keep], F.monotonically_increasing_id().alias(row), F.col(f"`{owner}`").alias(own),
        F.col(f"`{repository}`").alias(home), F.concat(*lists).alias(found)), "secret_matches")

    judged = with_ownership(written(candidates(rows, row, found, own, home), "secret_candidates"))
    status = F.when(F.col("owners") > FEW_OWNERS, "copied").when(F.col("random"), "live").otherwise("weak")
    wary = F.array(*[F.lit(k.only_live) for k in kinds])[F.col("rank")]
    plain = Window.partitionBy("row").orderBy("start", "rank")
    earlier = F.max(F.when(~F.col("wary"), F.col("end"))).over(plain.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(~F.col("wary"), F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1))
    covered = F.coalesce(earlier > F.col("start"), F.lit(False)) | F.coalesce(later < F.col("end"), F.lit(False))
    shown = (
        judged.withColumn("status", status).withColumn("wary", wary).withColumn("covered", covered)
        .where("not wary or status = 'live' and not covered")
    )
    secret = F.struct("start", "end", "rank", "status", "repositories", "owners")
    listed = shown.groupBy(F.col("row").alias(row)).agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    names = F.array(*[F.lit(k.name) for k in kinds])
    ordered = F.transform(
        F.array_sort(F.transform("secrets", lambda s: F.struct(s["start"], s["rank"], s["end"], s["status"], s["repositories"], s["owners"]))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), names[s["rank"]].alias("kind"), s["status"].alias("status"),
                           s["repositories"].alias("repositories"), s["owners"].alias("owners")))
    empty = F.array().cast("array<struct<start: long, end: long, kind: string, status: string, repositories: long, owners: long>>")
    joined = rows.select(*[F.col(f"`{c}`") for c in keep], row).join(listed, row, "left").drop(row)
    return replace_columns(joined, secrets=F.coalesce(ordered, empty))
