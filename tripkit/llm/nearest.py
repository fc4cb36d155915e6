"""Approximate nearest neighbours by inner product, through a few stable projections.

Vectors get one more component that brings them all to the same length; then the largest
inner product is the smallest distance. A handful of random normal projections keep
distances in this sense: the square of a projected distance is that of the true one times
a chi-square variable. The projected points are held in a kd-tree. A query takes its boxes
by growing projected distance and scores every point in them, until a point as close as
the ones in hand would, by the chi-square distribution, hardly ever be projected as far out
as the next box.

The upper levels of the tree deal the points into blocks, one task each. A query first
searches the block where it falls; the distances found there tell which other blocks it
still has to visit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.vector_blocks import BLOCK_ROWS, blocks_for, matrix, padded, search, usable

SAMPLE = 50_000  # points, about, that place the upper splits; all points are indexed
LEAF = 128  # points in a box of a block's own tree
QUERY = ["query", "print"]


def chi_square_bound(freedom: int, share: float) -> float:
    """The value below which a chi-square variable lies with probability ``share``."""

    def below(x: float) -> float:
        a, term, total = freedom / 2, 1.0, 1.0
        for k in range(1, 1000):
            term *= x / 2 / (a + k)
            total += term
        return total * math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1))

    low, high = 1e-9, 20.0 * freedom + 100
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


@dataclass
class KdTree:
    """Splits of a full binary tree: node ``k`` has the children ``2k + 1`` and ``2k + 2``."""

    axis: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaves: int) -> KdTree:
        """Halve the points at the median of their widest dimension, to ``leaves`` or more."""
        nodes = (1 << max(leaves - 1, 0).bit_length()) - 1
        axis, value = np.zeros(nodes, np.int64), np.zeros(nodes)
        parts = [points]
        for k in range(nodes):
            part, parts[k] = parts[k], None
            if len(part):
                axis[k] = np.argmax(part.max(axis=0) - part.min(axis=0))
                value[k] = np.median(part[:, axis[k]])
            right = part[:, axis[k]] > value[k]
            parts += [part[~right], part[right]]
        return cls(axis, value)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        while len(node) and node[0] < len(self.axis):
            right = points[np.arange(len(points)), self.axis[node]] > self.value[node]
            node = 2 * node + 1 + right
        return node - len(self.axis)

    def boxes(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """The leaves' lower and upper bounds."""
        low, high = [np.full(dimensions, -np.inf)], [np.full(dimensions, np.inf)]
        for k, (axis, value) in enumerate(zip(self.axis, self.value)):
            low += [low[k], low[k].copy()]
            high += [high[k].copy(), high[k]]
            high[-2][axis] = low[-1][axis] = value
        return np.array(low[len(self.axis) :]), np.array(high[len(self.axis) :])


def _box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    out = np.zeros((len(points), len(low)))
    for j in range(points.shape[1]):
        x = points[:, j, None]
        out += np.maximum(np.maximum(low[:, j] - x, x - high[:, j]), 0) ** 2
    return out


@dataclass
class Projection:
    """Maps vectors and queries, all divided by ``scale``, to points; ``length`` is the
    common length that the additional component brings vectors to."""

    axes: np.ndarray
    scale: float
    length: float
    stop: float

    def of_rows(self, x: np.ndarray) -> np.ndarray:
        x = x / self.scale
        rest = np.sqrt(np.maximum(self.length**2 - (x * x).sum(axis=1), 0))
        return x @ self.axes[:-1] + rest[:, None] * self.axes[-1]

    def of_queries(self, x: np.ndarray) -> np.ndarray:
        x = x / self.scale
        return (x * (self.length / np.linalg.norm(x, axis=1))[:, None]) @ self.axes[:-1]

    def reach(self, x: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Squared projected distance up to which points may beat ``score`` for query ``x``."""
        cosine = score / self.scale / np.linalg.norm(x / self.scale, axis=1) / self.scale / self.length
        return self.stop * 2 * self.length**2 * np.maximum(1 - cosine, 0)


@dataclass
class Boxes:
    """A block's vectors in the order of the leaves that hold them."""

    projection: Projection
    vectors: np.ndarray
    ids: list[list]
    first_id: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, projection: Projection) -> Boxes:
        vectors = matrix(block.column("vector"))
        points = projection.of_rows(vectors)
        leaf = KdTree.of(points, math.ceil(len(points) / LEAF)).leaf_of(points)
        order = np.argsort(leaf, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(leaf[order]) > 0])
        ids = block.column("ids").to_pylist()
        ids = [ids[i] for i in order.tolist()]
        points = points[order]
        return cls(
            projection, vectors[order], ids, np.array([i[0] for i in ids]), np.r_[starts, len(points)],
            np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts),
        )

    def nearest(self, queries: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, score, row)`` of the best ``k`` rows per query that reach its ``bound``."""
        distance = _box_distances(self.projection.of_queries(queries), self.low, self.high)
        order = np.argsort(distance, axis=1)
        query, score, row = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        bound = bound.copy()
        at, step = 0, 1
        while at < order.shape[1]:
            # Boxes further away than this cannot hold a better point, all but surely.
            reach = self.projection.reach(queries, bound)
            turn = order[:, at : at + step]
            asked, nth = np.nonzero(np.take_along_axis(distance, turn, axis=1) <= reach[:, None])
            if not len(asked):
                break
            box = turn[asked, nth]
            by_box = np.argsort(box, kind="stable")
            cuts = np.flatnonzero(np.r_[True, np.diff(box[by_box]) > 0])
            found = [(query, score, row)]
            for some in np.split(by_box, cuts[1:]):
                start, end = self.starts[box[some[0]]], self.starts[box[some[0]] + 1]
                scores = queries[asked[some]] @ self.vectors[start:end].T
                q, r = np.nonzero(scores >= bound[asked[some], None])
                found.append((asked[some][q], scores[q, r], start + r))
            query, score, row = map(np.concatenate, zip(*found))
            first = np.lexsort((self.first_id[row], -score, query))
            query, score, row = query[first], score[first], row[first]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            last = rank == k - 1
            bound[query[last]] = np.maximum(bound[query[last]], score[last])
            query, score, row = query[rank < k], score[rank < k], row[rank < k]
            at, step = at + step, 2 * step
        return query, score, row


def nearest_neighbours(
    df: DataFrame,
    queries: Column,
    k: int = 20,
    id: str = "vec_id",
    vector: str = "embedding",
    projections: int = 8,
    certainty: float = 0.95,
    block_rows: int = BLOCK_ROWS,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id`` under its own name and ``score``, best
    first and ties by smaller id; fewer than ``k`` only where there are fewer. A row that
    belongs among them is missed with a probability of at most ``1 - certainty``; scores
    are exact. A query's own id is left out.

    Rows with a NULL id or vector, a vector that is empty or all zero, or a component that
    is NULL or not finite take no part; shorter vectors end in zeros. Rows that repeat an
    id with another vector count each, as queries too; full repeats count once. Equal
    vectors are one point in the index with its ``k + 1`` smallest ids, which is all that
    any result can hold of them. The upper splits of the tree come from a sample of about
    ``SAMPLE`` points, and every row is indexed.
    """
    whole = F.transform(F.col(vector), lambda x: x.cast("double"))
    fit = df.where(F.col(id).isNotNull() & usable(F.col(vector)) & F.exists(F.col(vector), lambda x: x != 0)).select(
        F.col(id).alias("id"), whole.alias("vector"), queries.alias("asks_too")
    )
    size, scale = fit.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    size, scale = size or 1, scale or 1.0
    fit = fit.withColumn("vector", padded(F.col("vector"), size))
    # The filter on the rank lets Spark drop a common vector's other ids before the shuffle.
    same = Window.partitionBy("vector").orderBy("id")
    points = (
        fit.select("id", "vector")
        .withColumn("nth", F.dense_rank().over(same))
        .where(F.col("nth") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .checkpoint()
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / scale) * (x / scale))
    n, length = points.agg(F.count("*"), F.sqrt(F.coalesce(F.max(square), F.lit(1.0)))).first()
    axes = np.random.default_rng(seed).standard_normal((size + 1, projections))
    # Rounding must not push the longest vector past the common length.
    projection = Projection(axes, scale, length * (1 + 1e-12), chi_square_bound(projections, certainty))

    blocks = blocks_for(n, block_rows)
    sample = np.zeros((0, projections))
    if blocks > 1:
        some = points.sample(min(1.0, SAMPLE / n), seed=seed).select("vector").toArrow()
        sample = projection.of_rows(matrix(some.column("vector")))
    tree = KdTree.of(sample, blocks)
    blocks = len(tree.axis) + 1
    low, high = tree.boxes(projections)

    def block_of(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(projection.of_rows(matrix(vectors))).astype(np.int32))

    def home_of(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(projection.of_queries(matrix(vectors))).astype(np.int32))

    def others_in_reach(vectors: pa.Array, homes: pa.Array, bounds: pa.Array) -> pa.Array:
        x, home = matrix(vectors), homes.to_numpy()
        reach = projection.reach(x, bounds.to_numpy())
        out = []
        for at in range(0, len(x), step := max(1, (1 << 22) // blocks)):
            some = slice(at, at + step)
            near = _box_distances(projection.of_queries(x[some]), low, high) <= reach[some, None]
            near[np.arange(len(near)), home[some]] = False
            out += [np.flatnonzero(row).tolist() for row in near]
        return pa.array(out, pa.list_(pa.int32()))

    def answer(boxes: Boxes, asked: pa.RecordBatch) -> pa.RecordBatch:
        query, score, row = boxes.nearest(matrix(asked.column("vector")), asked.column("bound").to_numpy(), k + 1)
        found = [[] for _ in range(len(asked))]
        for q, s, r in zip(query.tolist(), score.tolist(), row.tolist()):
            found[q].append({"score": s, "ids": boxes.ids[r]})
        pair = pa.struct([("score", pa.float64()), ("ids", pa.list_(id_kind))])
        return pa.RecordBatch.from_arrays(
            [asked.column("query"), asked.column("print"), pa.array(found, pa.list_(pair))], [*QUERY, "found"]
        )

    id_type = df.schema[id].dataType.simpleString()
    id_kind = fit.select("id").limit(0).toArrow().schema.field("id").type
    result = f"query {id_type}, print bigint, found array<struct<score: double, ids: array<{id_type}>>>"
    rows = points.withColumn("block", F.arrow_udf(block_of, "int")("vector"))
    asked = (
        fit.where("asks_too")
        .select(F.col("id").alias("query"), F.xxhash64("vector").alias("print"), "vector")
        .dropDuplicates(QUERY)
        .withColumn("block", F.arrow_udf(home_of, "int")("vector"))
        .withColumn("bound", F.lit(float("-inf")))
        .checkpoint()
    )
    prepare = lambda block: Boxes.of(block, projection)
    at_home = search(rows, asked, blocks, prepare, answer, result).checkpoint()
    # What a query has found at home bounds its search elsewhere.
    last = F.coalesce(F.get("found", F.lit(k))["score"], F.lit(float("-inf")))
    known = asked.drop("bound").join(at_home.select(*QUERY, last.alias("bound")), QUERY, "left")
    known = known.fillna(float("-inf"), ["bound"])
    others = F.arrow_udf(others_in_reach, "array<int>")("vector", "block", "bound")
    elsewhere = known.withColumn("others", others).select(*QUERY, "vector", "bound", F.explode("others").alias("block"))
    found = at_home.union(search(rows, elsewhere, blocks, prepare, answer, result))
    best = Window.partitionBy(*QUERY).orderBy(F.desc("score"), "id")
    return (
        found.select(*QUERY, F.inline("found"))
        .select(*QUERY, "score", F.explode("ids").alias("id"))
        .where(F.col("id") != F.col("query"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id), "score")
    )
