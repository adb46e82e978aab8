"""Exact top-k search by histogram selection.

Every query is scored against every vector with integer inner products.  Histograms of
the scores, summed over all shards, locate each query's k-th value: the bin that
holds it is divided again until it is one value wide.  A last pass keeps the scores
above that value and, of those equal to it, the smallest ids.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import written
from tripmart.llm.vectors import BLOCK, SHARD, blocks_of, by_cell, deal, matrix, repeat, usable_vectors

BINS = 1024


def scores_of(shard: pa.Table, asked: pa.Table) -> np.ndarray:
    """Integer scores, one row per query; a query's own row scores lowest of all."""
    if not asked.num_rows or not shard.num_rows:
        return np.zeros((asked.num_rows, shard.num_rows), np.int64)
    scores = (matrix(asked) @ matrix(shard).T).astype(np.int64)
    scores[asked["row"].to_numpy()[:, None] == shard["row"].to_numpy()[None, :]] = np.iinfo(np.int64).min
    return scores


def top_bins(shard: pa.Table, asked: pa.Table, width: int, k: int) -> pa.Table:
    """Per query the highest bins with scores above ``floor``, as far down as this shard's k-th score.

    Lower bins can't hold the k-th score of all shards.
    """
    rows, bins, counts = [], [], []
    for row, floor, ceiling, line in zip(asked["row"].to_pylist(), asked["floor"].to_pylist(), asked["ceiling"].to_pylist(), scores_of(shard, asked)):
        line = line[(line >= floor) & (line < ceiling)]
        if len(line) > k:
            line = line[line >= np.partition(line, len(line) - k)[len(line) - k] // width * width]
        own, times = np.unique(line // width, return_counts=True)
        rows += [row] * len(own)
        bins.append(own)
        counts.append(times)
    none = [np.zeros(0, np.int64)]
    return pa.table({"row": pa.array(rows, pa.int64()), "bin": np.concatenate(bins + none), "times": np.concatenate(counts + none)})


def best_of_shard(shard: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """Scores above the k-th value, and the k smallest ids that reach it."""
    ids = shard["id"].to_numpy()
    rows, found, scores = [], [], []
    for row, least, line in zip(asked["row"].to_pylist(), asked["floor"].to_pylist(), scores_of(shard, asked)):
        over, ties = np.flatnonzero(line > least), np.flatnonzero(line == least)
        chosen = np.r_[over, ties[np.argsort(ids[ties], kind="stable")[:k]]]
        rows += [row] * len(chosen)
        found.append(ids[chosen])
        scores.append(line[chosen])
    none = [np.zeros(0, np.int64)]
    return pa.table({"row": pa.array(rows, pa.int64()), "id": np.concatenate(found + none), "score": np.concatenate(scores + none)})


def top_k(rows: DataFrame, is_query: str, k: int = 5, scale: int = 256, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query row's ``k`` highest scores over all other rows: query_id, rank, id, score.

    Components become ``floor(scale * x)``; the score is their inner product, exact while it
    stays under 2 ** 53.  ``is_query`` is a condition on ``id``.  Ties go to the smaller id;
    rows that repeat an id are vectors and queries of their own.  A query has fewer
    rows only if there are fewer vectors of its length.
    """
    vectors = usable_vectors(rows, id, vector, lambda x: F.floor(x * scale).cast("double"))
    asked = vectors.where(is_query)
    found = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    shards, blocks = blocks_of(found[0], SHARD), blocks_of(asked.count(), BLOCK)
    dealt = repeat(deal(vectors, "shard", shards), "block", blocks)
    reach = math.ceil(found[1] or 0) + 1
    asked = deal(asked, "block", blocks).withColumns({"floor": F.lit(-reach), "ceiling": F.lit(reach), "missing": F.lit(k)})
    # Each bin is cut into bins of the next pass, so all widths are powers of one number.
    for power in reversed(range(max(1, math.ceil(math.log(2 * reach, BINS))))):
        step = BINS**power
        counted = (
            by_cell(dealt, repeat(asked, "shard", shards), lambda s, q: top_bins(s, q, step, k), "row long, bin long, times long")
            .groupBy("row", "bin").agg(F.sum("times").alias("times"))
        )
        down = Window.partitionBy("row").orderBy(F.desc("bin"))
        located = (
            counted.withColumn("upto", F.sum("times").over(down)).join(asked.select("row", "missing"), "row")
            .withColumn("reached", F.col("upto") >= F.col("missing"))
            .groupBy("row").agg(
                F.max(F.when(F.col("reached"), F.col("bin"))).alias("bin"), F.min("bin").alias("lowest"),
                F.coalesce(F.max(F.when(~F.col("reached"), F.col("upto"))), F.lit(0)).alias("above"))
        )
        here = F.coalesce("bin", "lowest")
        asked = written(
            asked.join(located, "row").select(
                "row", "id", "dims", "vector", "block", (here * step).alias("floor"), (here * step + step).alias("ceiling"),
                F.greatest(F.col("missing") - F.when(F.col("bin").isNull(), 0).otherwise(F.col("above")), F.lit(1)).alias("missing")), "topk")
    best = by_cell(dealt, repeat(asked, "shard", shards), lambda s, q: best_of_shard(s, q, k), "row long, id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .join(asked.select("row", F.col("id").alias("query_id")), "row").select("query_id", "rank", F.col("id").alias(id), "score")
    )
