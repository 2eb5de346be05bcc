"""Exact top-k search by inner product with KD-trees.

Vectors are dealt into shards. Each shard is a KD-tree: groups are split at the median of their
widest component, down to leaves of ``LEAF`` vectors, and every node has the tight bounding box of its
members. The box bounds the inner product that any member can reach with a query, so the search
opens nodes from the highest bound down and ends when no open node can beat the k-th best score.

Queries travel in blocks. A task takes one block through several shards in a row and carries every
query's k-th best score from shard to shard, so later trees are pruned from their root on. What a
task holds is one block of queries with their best k, and one shard. The best of the tasks are
merged per query at the end.

Floating-point scores are exact while they stay below ``EXACT``. Where components are too large for
that, all vectors of a shard are compared, and those that may be among the best get their scores in
whole numbers of any size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswalker.sources.scratch import landed

LEAF = 128
SHARD = 4096  # vectors
BLOCK = 1024  # queries
SHARDS_PER_TASK = 4
EXACT = 1 << 53  # whole numbers up to here have their own floating-point number
_PACKED = "n long, ids binary, points binary"


def scaled(vectors: Column, scale: float) -> Column:
    """floor(scale * x) of every component, as a floating-point number; null for vectors that are null
    or hold a component that is null or not finite once scaled."""
    def whole(x: Column) -> Column:  # larger numbers have no fraction
        return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)

    products = F.transform(vectors, lambda x: x.cast("double") * scale)
    usable = F.forall(products, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(products, whole))


def _packed(size: int):
    """Rows (id, point) as blocks of at most ``size``: n, and the bytes of ids and points."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        points: list[list[int]] = []
        def block() -> pa.RecordBatch:
            width = max(map(len, points))  # shorter vectors end in zeros
            rows = np.zeros((len(points), width))
            for row, point in zip(rows, points):
                row[:len(point)] = point
            return pa.RecordBatch.from_arrays(
                [pa.array([len(ids)]), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                 pa.array([rows.tobytes()], pa.binary())], ["n", "ids", "points"])

        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                ids += part.column(0).to_pylist()
                points += part.column(1).to_pylist()
                while len(ids) >= size:
                    rest = ids[size:], points[size:]
                    del ids[size:], points[size:]
                    yield block()
                    ids, points = rest
        if ids:
            yield block()

    return pack


def _unpacked(n: int, ids: bytes, points: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(points).reshape(n, -1)


class Tree:
    """A KD-tree over points in rows; ids decide between equal scores, the smaller first."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.spans: list[tuple[int, int]] = []
        self.below: list[tuple[int, int] | None] = []

        def grow(start: int, end: int) -> int:
            node = len(self.spans)
            self.spans.append((start, end))
            self.below.append(None)
            own = order[start:end]
            if end - start > LEAF:
                members = points[own]
                axis = int(np.argmax(members.max(axis=0) - members.min(axis=0)))
                order[start:end] = own[np.argsort(members[:, axis], kind="stable")]
                middle = (start + end) // 2
                self.below[node] = grow(start, middle), grow(middle, end)
            return node

        grow(0, len(ids))
        self.ids, self.points = ids[order], points[order]
        self.low = np.stack([self.points[a:b].min(axis=0) for a, b in self.spans])
        self.high = np.stack([self.points[a:b].max(axis=0) for a, b in self.spans])
        self.first = [int(self.ids[a:b].min()) for a, b in self.spans]

    def search(self, queries: np.ndarray, own: np.ndarray, best: list[list[tuple[int, int]]],
               k: int) -> None:
        """Improves ``best``: for every query, up to k pairs (-score, id) in order."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for query, own_id, reach, found in zip(queries, own.tolist(), bounds, best):
            nodes = [(-reach[0], self.first[0], 0)]
            while nodes:
                node = heapq.heappop(nodes)
                if len(found) == k and node[:2] > found[-1]:
                    break
                if below := self.below[node[2]]:
                    for child in below:
                        heapq.heappush(nodes, (-reach[child], self.first[child], child))
                    continue
                start, end = self.spans[node[2]]
                scores = self.points[start:end] @ query
                least = max(-EXACT, min(EXACT, -found[-1][0])) if len(found) == k else -EXACT
                places = np.flatnonzero(scores >= least)
                ids = self.ids[start:end][places]
                near = np.lexsort((ids, -scores[places]))[:k + 1]
                found += [(-int(score), int(i)) for score, i in zip(scores[places][near], ids[near])
                          if i != own_id]
                found.sort()
                del found[k:]


def _compare_all(ids: np.ndarray, points: np.ndarray, queries: np.ndarray, own: np.ndarray,
                 best: list[list[tuple[int, int]]], k: int) -> None:
    """Improves ``best`` as a tree's search does, for components of any size."""
    for query, own_id, found in zip(queries, own.tolist(), best):
        with np.errstate(over="ignore", invalid="ignore"):
            scores = points @ query
            error = np.abs(points) @ np.abs(query) * (len(query) + 2) * 2.0 ** -52
            low, high = scores - error, scores + error
        low[np.isnan(low)] = -np.inf
        least = np.sort(low)[-min(k + 1, len(low))]  # one of them may be the query itself
        numbers = [int(x) for x in query]
        for place in np.flatnonzero(~(high < least)):
            if ids[place] != own_id:
                score = sum(int(x) * y for x, y in zip(points[place], numbers))
                found.append((-score, int(ids[place])))
        found.sort()
        del found[k:]


def _sortable(number: int) -> bytes:
    """Bytes that are in the order of the whole numbers they stand for."""
    size = number.bit_length() // 8 + 1
    if number < 0:
        return (0x8000 - size).to_bytes(2) + (number + (1 << 8 * size)).to_bytes(size)
    return (0x8000 + size).to_bytes(2) + number.to_bytes(size)


def _search(k: int):
    """Rows in order of task: a block of queries (step -1), then the shards that it meets."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = queries = np.zeros(0)
        best: list[list[tuple[int, int]]] = []

        def result() -> pa.RecordBatch:
            rows = [(int(i), vec_id, -less) for i, found in zip(own, best) for less, vec_id in found]
            query_ids, vec_ids, scores = zip(*rows) if rows else ([], [], [])
            fitting = [score if -1 << 63 <= score < 1 << 63 else None for score in scores]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in (query_ids, vec_ids, fitting)),
                 pa.array([_sortable(score) for score in scores], pa.binary())],
                ["query_id", "vec_id", "score", "order"])

        for batch in batches:
            for row in batch.to_pylist():
                ids, points = _unpacked(row["n"], row["ids"], row["points"])
                if row["step"] < 0:
                    yield result()
                    own, queries, best = ids, points, [[] for _ in ids]
                    continue
                width = max(points.shape[1], queries.shape[1])
                points, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (points, queries))
                if np.abs(points).max(initial=0) * np.abs(queries).max(initial=0) * width < EXACT:
                    Tree(ids, points).search(queries, own, best, k)
                else:
                    _compare_all(ids, points, queries, own, best, k)
        yield result()

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int, shard: int = SHARD, block: int = BLOCK,
          shards_per_task: int = SHARDS_PER_TASK) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of highest inner product for every query.

    Both inputs have the columns id (integer) and point (whole components, see ``scaled``). A vector
    is no candidate for a query with its id. Equal scores rank by the smaller id. Rows without a point
    take no part; rows that share an id count once, with the smallest point. Shorter vectors are
    filled up with zeros. A score that no long can hold is null; its rank is right all the same.
    """
    shards = _placed(vectors, shard)
    blocks = _placed(queries, block)
    n_shards, n_blocks = shards.count(), blocks.count()
    if not n_shards or not n_blocks:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long")
    n_lanes = -(-n_shards // shards_per_task)
    steps = shards.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        (F.col("place") % n_lanes).alias("lane"), F.col("place").alias("step"), "n", "ids", "points")
    starts = blocks.select(
        F.col("place").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1))).alias("lane"),
        F.lit(-1).alias("step"), "n", "ids", "points")
    found = (steps.unionByName(starts).repartition(n_blocks * n_lanes, "block", "lane")
             .sortWithinPartitions("block", "lane", "step")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long, order binary"))
    order = Window.partitionBy("query_id").orderBy(F.desc("order"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _placed(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` in packed blocks, numbered from 0 by the column place."""
    once = (rows.where(F.col("id").isNotNull() & F.col("point").isNotNull())
            .groupBy("id").agg(F.min("point").alias("point")))
    # Full blocks, however many partitions the grouping above was dealt over.
    once = once.coalesce(-(-once.count() // size) or 1)
    packed = landed(once.mapInArrow(_packed(size), _PACKED)
                    .withColumn("number", F.monotonically_increasing_id()), "vectors")
    # Only the blocks' numbers are put in order; there is one for every ``size`` rows.
    places = packed.select("number", (F.row_number().over(Window.orderBy("number")) - 1).alias("place"))
    return packed.join(places, "number").drop("number")
