"""A stated set of query vectors against all vectors, in blocks of bounded size.

Vectors are numbered and dealt evenly to shards, queries to blocks.  Each pair of a
shard and a query block is one group of a co-grouped operation, so no task holds
more than one of either, whatever the input's size or repeated rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import written

SHARD, BLOCK = 8192, 2048


def usable_vectors(rows: DataFrame, id: str, vector: str, measure: Callable[[Column], Column] | None = None) -> DataFrame:
    """Numbered vectors (row, id, dims, vector) as doubles, written once.

    Rows with a null id, and vectors that are null, empty or hold a null, NaN or
    infinite component, take no part.  ``measure`` turns components into others.
    """
    as_double = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    kept = rows.select(F.col(f"`{id}`").cast("long").alias("id"), as_double.alias("vector")).where("id is not null and vector is not null").where(finite & (F.size("vector") > 0))
    if measure is not None:
        kept = kept.withColumn("vector", F.transform("vector", measure))
    return written(kept, "vectors").select(F.monotonically_increasing_id().alias("row"), "id", F.size("vector").alias("dims"), "vector")


def blocks_of(rows: int, size: int) -> int:
    return max(1, math.ceil(rows / size))


def deal(rows: DataFrame, name: str, blocks: int) -> DataFrame:
    return rows.withColumn(name, F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))


def repeat(rows: DataFrame, name: str, blocks: int) -> DataFrame:
    """Each row once for every block of the other side."""
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))


def by_cell(shards: DataFrame, queries: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work(shard, queries)`` for each pair of a shard and a query block with vectors of equal length."""
    keys = ["dims", "shard", "block"]

    def cell(shard: pa.Table, asked: pa.Table) -> pa.Table:
        return work(shard, asked if shard.num_rows else asked.slice(0, 0))

    return shards.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(cell, schema)


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    if not table.num_rows:
        return np.zeros((0, 1))
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
