"""Approximate nearest neighbours by vantage-point trees.

Vectors are scaled to length one, where Euclidean distance orders them as cosine does.
Each shard has a tree: an inner node splits its vectors by their distance from a
vantage point.  A search leaves out the far side of a split when the
triangle inequality, relaxed by a factor, rules it out: at factor one the search is exact,
above one it visits less.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import written
from tripmart.llm.vectors import BLOCK, SHARD, blocks_of, by_cell, deal, matrix, repeat, usable_vectors

LEAF = 64
#: Squared distances are compared in steps of two to the minus 38; within a step the point with the smaller number is nearer.
STEPS, NUMBER_BITS = float(1 << 38), 22


class VantageTree:
    """A tree over the distinct unit vectors of one shard, as flat arrays.

    Node i splits ``order[first[i]:last[i]]`` by distance from ``points[vantage[i]]``;
    ``near[i]`` and ``far[i]`` are its children, -1 in leaves.
    """

    FIELDS = ("points", "order", "first", "last", "vantage", "radius", "near", "far")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @classmethod
    def build(cls, points: np.ndarray, leaf: int = LEAF) -> VantageTree:
        order = np.arange(len(points))
        nodes: list[list[float]] = []
        waiting = [(0, len(points), -1, 0)]
        while waiting:
            first, last, parent, side = waiting.pop()
            number = len(nodes)
            if parent >= 0:
                nodes[parent][side] = number
            nodes.append([first, last, -1, 0.0, -1, -1])
            if last - first <= leaf:
                continue
            own = order[first:last]
            vantage = own[(first * 31 + last) % len(own)]
            away = distances(points[own], points[vantage])
            middle = len(own) // 2
            placed = np.argpartition(away, middle)
            order[first:last] = own[placed]
            nodes[number][2:4] = vantage, away[placed[middle]]
            waiting += [(first, first + middle, number, 4), (first + middle, last, number, 5)]
        table = np.array(nodes)
        whole = lambda k: table[:, k].astype(np.int64)
        return cls(points=points, order=order, first=whole(0), last=whole(1), vantage=whole(2), radius=table[:, 3], near=whole(4), far=whole(5))

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def load(cls, blob: bytes) -> VantageTree:
        with np.load(io.BytesIO(blob)) as arrays:
            return cls(**{name: arrays[name] for name in cls.FIELDS})

    def search(self, asked: np.ndarray, k: int, factor: float) -> np.ndarray:
        """Each query's k nearest points (-1 where there are fewer), of equally near ones the first; all queries descend together."""
        none = np.iinfo(np.int64).max
        best = np.full((len(asked), k), none)

        def visit(node: int, who: np.ndarray) -> None:
            if not len(who):
                return
            if self.near[node] < 0:
                own = self.order[self.first[node]:self.last[node]]
                steps = (np.maximum(2 - 2 * asked[who] @ self.points[own].T, 0) * STEPS).astype(np.int64)
                both = np.concatenate([best[who], steps << NUMBER_BITS | own], axis=1)
                best[who] = np.partition(both, k - 1, axis=1)[:, :k]
                return
            gap = distances(asked[who], self.points[self.vantage[node]]) - self.radius[node]
            inside = gap < 0
            for first, second, mine in ((self.near[node], self.far[node], inside), (self.far[node], self.near[node], ~inside)):
                visit(first, who[mine])
                worst = best[who[mine]].max(axis=1)
                reach = np.where(worst == none, np.inf, np.sqrt(((worst >> NUMBER_BITS) + 1) / STEPS))
                visit(second, who[mine][np.abs(gap[mine]) * factor <= reach + 1e-7])

        visit(0, np.arange(len(asked)))
        return np.where(best == none, -1, best & (1 << NUMBER_BITS) - 1)


def distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ other, 0))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_index(vectors: DataFrame, shards: int, k: int) -> DataFrame:
    """One tree per shard, with the original vectors and the smallest ids of each distinct one.

    Of equal vectors only the ``k`` + 1 rows with the smallest ids can be among a query's nearest.
    """

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("id", "ascending"), ("row", "ascending")])
        points, seen, place = np.unique(matrix(shard), axis=0, return_index=True, return_inverse=True)
        # Distinct vectors are numbered by their smallest id, which decides between equally near ones.
        by_id = np.argsort(seen)
        points, place = points[by_id], np.argsort(by_id)[place.ravel()]
        order = np.argsort(place, kind="stable")
        starts = np.searchsorted(place[order], np.arange(len(points)))
        turn = np.arange(len(order)) - starts[place[order]]
        kept = order[turn <= k]
        return pa.table({
            "dims": shard["dims"][:1], "shard": shard["shard"][:1], "tree": pa.array([VantageTree.build(unit(points)).dump()], pa.binary()),
            "vectors": pa.array([points.ravel()], pa.list_(pa.float64())), "place": pa.array([place[kept]], pa.list_(pa.int64())),
            "ids": pa.array([shard["id"].to_numpy()[kept]], pa.list_(pa.int64())), "rows": pa.array([shard["row"].to_numpy()[kept]], pa.list_(pa.int64()))})

    schema = "dims int, shard int, tree binary, vectors array<double>, place array<long>, ids array<long>, rows array<long>"
    return written(deal(vectors, "shard", shards).groupBy("dims", "shard").applyInArrow(build, schema), "vantage")


def search_shard(index: pa.Table, asked: pa.Table, k: int, factor: float) -> pa.Table:
    """The k nearest rows of one shard for each query, with exact cosines."""
    out: list[tuple[int, int, float]] = []
    if index.num_rows and asked.num_rows:
        tree, queries = VantageTree.load(index["tree"][0].as_py()), matrix(asked)
        points = index["vectors"][0].values.to_numpy().reshape(-1, queries.shape[1])
        place, ids, rows = (index[c][0].values.to_numpy() for c in ("place", "ids", "rows"))
        ends = np.searchsorted(place, np.arange(len(points) + 1))
        lengths = np.sqrt((points * points).sum(axis=1))
        for query, own, near in zip(queries, asked["row"].to_pylist(), tree.search(unit(queries), k + 1, factor)):
            near = near[near >= 0]
            cosines = (points[near] * query).sum(axis=1) / (lengths[near] * np.sqrt((query * query).sum()))
            found = [(-c, ids[i], i) for c, p in zip(cosines, near) for i in range(ends[p], ends[p + 1]) if rows[i] != own]
            out += [(own, int(name), float(-c)) for c, name, _ in sorted(found)[:k]]
    columns = list(zip(*out)) or [[], [], []]
    return pa.table({"row": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def nearest(rows: DataFrame, is_query: str, k: int = 5, factor: float = 1.0, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query row's ``k`` nearest other rows by cosine: query_id, rank, id, score.

    ``is_query`` is a condition on ``id``.  Vectors of length zero take no part.  Ties go
    to the smaller id; rows that repeat an id are vectors and queries of their own.
    Every row is indexed and every shard searched; only ``factor`` above one may miss neighbours.
    """
    vectors = usable_vectors(rows, id, vector).where(F.exists("vector", lambda x: x != 0))
    asked = vectors.where(is_query)
    shards, blocks = blocks_of(vectors.count(), SHARD), blocks_of(asked.count(), BLOCK)
    index = repeat(build_index(vectors, shards, k), "block", blocks)
    best = by_cell(index, repeat(deal(asked, "block", blocks), "shard", shards), lambda s, q: search_shard(s, q, k, factor), "row long, id long, score double")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .join(asked.select("row", F.col("id").alias("query_id")), "row").select("query_id", "rank", F.col("id").alias(id), "score")
    )
