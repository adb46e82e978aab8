"""Mix sources to target weights by temperature.

Source token shares p are raised to an exponent a in [0, 1] and normalised:
a = 1 keeps the corpus as it is, a = 0 gives every source the same weight.
Bisection finds the exponent that meets a target entropy or a limit on how often
a source repeats.  The weights are then realised as passes over permuted blocks
of documents: every source gets its whole passes, and of the last pass as many
blocks as its token budget covers.

Only sums per source and block are gathered, so a source with most of the
documents costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import fresh, written

BLOCKS = 1024
SECTIONS, STEPS = 16, 7


def word_count(text: Column) -> Column:
    """Whitespace-separated words; 0 for null or blank text."""
    trimmed = F.trim(F.coalesce(text, F.lit("")))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"\s+"))).cast("long")


def solve_exponent(sources: DataFrame, max_repeats: float | None, min_entropy: float | None) -> float:
    """The exponent for sources with a ``share``, found by repeated sectioning of [0, 1].

    With ``max_repeats``: the least exponent at which no source is used more than
    so many times as often as the least used one.  With ``min_entropy`` (nats): the
    largest exponent whose weights reach it, or 0 if none does.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        grid = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        a = F.col("a")
        rows = (
            sources.where("share > 0").select("share", F.explode(F.array(*map(F.lit, grid))).alias("a"))
            .groupBy("a").agg(
                F.sum(F.pow("share", a)).alias("z"),
                F.sum(F.pow("share", a) * F.log("share")).alias("plogp"),
                F.max(F.pow("share", a - 1)).alias("most"), F.min(F.pow("share", a - 1)).alias("least"))
            .select("a", (F.log("z") - a * F.col("plogp") / F.col("z")).alias("entropy"), (F.col("most") / F.col("least")).alias("repeats"))
            .orderBy("a").collect()
        )
        if not rows:
            return 1.0
        if max_repeats is not None:
            high = next((r["a"] for r in rows if r["repeats"] <= max_repeats), 1.0)
            low = max([r["a"] for r in rows if r["a"] < high], default=high)
        else:
            low = max([r["a"] for r in rows if r["entropy"] >= min_entropy], default=0.0)
            high = min([r["a"] for r in rows if r["a"] > low and r["entropy"] < min_entropy], default=low)
        if low == high:
            break
    return high if max_repeats is not None else low


def mix_sources(
    docs: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None,
    budget_tokens: int | None = None, source: str = "source", text: str = "text", id: str = "doc_id", seed: int = 1,
) -> DataFrame:
    """The mixture: each input row once for every pass that draws it.

    Added columns (input columns of these names are replaced): ``pass``, the number
    of earlier passes over the source, and ``block_order``, by which to sort the
    blocks of a pass.  Without ``budget_tokens`` the mixture is the smallest one
    that uses every document at least once; with it, sources may be cut.  A source
    gets its budget to within one block, which is 1/1024 of its documents or one
    document.  A null source counts as a source of its own; documents without
    words cost nothing and come along with their block.
    """
    block = F.pmod(F.xxhash64(F.col(f"`{id}`"), F.col(f"`{text}`"), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    blocks = written(
        docs.select(F.col(f"`{source}`").alias("source"), block.alias("block"), word_count(F.col(f"`{text}`")).alias("tokens"))
        .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mixing")
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("total"))
    everything = totals.agg(F.sum("total")).first()[0] or 0
    shares = totals.withColumn("share", F.col("total") / F.lit(max(everything, 1)))
    exponent = solve_exponent(shares, max_repeats, min_entropy)

    use = F.pow("share", F.lit(exponent - 1))
    least = shares.where("share > 0").agg(F.min(use), F.sum(F.pow("share", F.lit(exponent)))).first()
    scale = 1 / (least[0] or 1) if budget_tokens is None else budget_tokens / max(everything, 1) / (least[1] or 1)
    drawn = shares.withColumn("passes", F.when(F.col("share") > 0, F.round(use * scale, 9)).otherwise(F.lit(1.0)))
    drawn = drawn.select("source", "total", F.floor("passes").alias("whole"), (F.col("passes") - F.floor("passes")).alias("part"))

    order = lambda block, turn: F.xxhash64(block, turn, F.lit(seed))
    in_order = Window.partitionBy("source").orderBy("order")
    cuts = (
        blocks.join(drawn.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("source", "whole", "part", "total", "tokens", order(F.col("block"), F.col("whole")).alias("order"))
        .withColumn("before", F.sum("tokens").over(in_order) - F.col("tokens"))
        .groupBy("source", "whole")
        .agg(F.max(F.when(F.col("before") + F.col("tokens") / 2 < F.col("part") * F.col("total"), F.col("order"))).alias("last"))
    )
    docs = docs.drop("pass", "block_order")
    of, whole, last, here = fresh(docs, "mix_of", "mix_whole", "mix_last", "mix_block")
    plan = written(cuts.select(F.col("source").alias(of), F.col("whole").alias(whole), F.col("last").alias(last)), "mixing")
    joined = docs.withColumn(here, block).join(plan, F.col(f"`{source}`").eqNullSafe(F.col(of)))
    more = F.coalesce(order(F.col(here), F.col(whole)) <= F.col(last), F.lit(False)).cast("long")
    passes = F.col(whole) + more
    turns = F.when(passes > 0, F.sequence(F.lit(0).cast("long"), passes - 1))
    return (
        joined.select("*", F.explode(turns).alias("pass"))
        .withColumn("block_order", order(F.col(here), F.col("pass"))).drop(of, whole, last, here)
    )
