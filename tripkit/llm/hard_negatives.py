"""Hard negatives: rows of another label that score close below an anchor's positives.

Scores are inner products of whole-number vectors. The best rows of a block are found by
Fagin's threshold algorithm: the block keeps one list of its rows per dimension, sorted by
component. An anchor reads each list from the end that its own component's sign makes
promising, and scores every row it meets in full. No row still unmet can score more than
the anchor does with the components last read; once that threshold falls below the last
place of every result, the rest of the block cannot matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.vector_blocks import BLOCK_ROWS, blocks_for, matrix, padded, search, usable

FIRST_READ = 32  # entries read of each list at first; every later step reads four times as many
ANCHOR = ["anchor", "print"]


@dataclass
class SortedLists:
    """A block's rows, and for each dimension their numbers in the order of its components."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    order: np.ndarray  # dimensions x rows
    values: np.ndarray  # the components in that order
    widest: float  # anchors without greater components are scored in single precision

    @classmethod
    def of(cls, block: pa.Table) -> SortedLists:
        rows = matrix(block.column("vector"))
        order = np.argsort(rows, axis=0)
        ids, labels = (block.column(c).to_numpy() for c in ("id", "label"))
        values = np.take_along_axis(rows, order, axis=0).T.copy()
        # Single precision holds whole numbers below 2 ** 24, and so their sums, exactly.
        most = float(np.abs(rows).max(initial=1))
        if most < 1 << 24:
            rows = rows.astype(np.float32)
        return cls(ids, labels, rows, order.T.astype(np.int32), values, (1 << 24) / (most * rows.shape[1]))

    def scored(self, anchor: np.ndarray, enough) -> tuple[np.ndarray, np.ndarray]:
        """The rows that ``anchor`` meets, and their scores, until ``enough(rows, scores,
        threshold)`` holds or all rows are met."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        factor = anchor.astype(self.rows.dtype) if np.abs(anchor).max() < self.widest else anchor
        met = np.zeros(n, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        read, step = 0, FIRST_READ if len(up) + len(down) else n
        while read < n:
            until = min(n, read + step)
            before = met.copy()
            met[self.order[up, n - until : n - read]] = True
            met[self.order[down, read:until]] = True
            if until == n:
                met[:] = True
            new = np.flatnonzero(met & ~before)
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.rows[new] @ factor])
            limit = anchor[up] @ self.values[up, n - until] + anchor[down] @ self.values[down, until - 1]
            if enough(rows, scores, limit):
                break
            read, step = until, 4 * step
        return rows, scores

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> list[dict]:
        """The first ``k`` of ``rows`` by falling score, then id."""
        if len(rows) > k:
            last = np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[scores >= last], scores[scores >= last]
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return [{"id": i, "score": int(s)} for i, s in zip(self.ids[rows[first]].tolist(), scores[first].tolist())]

    def positives(self, anchor: np.ndarray, id: int, label: int, k: int) -> list[dict]:
        """The ``k`` best other rows of the anchor's label."""
        fits = (self.labels == label) & (self.ids != id)

        def enough(rows: np.ndarray, scores: np.ndarray, limit: float) -> bool:
            scores = scores[fits[rows]]
            return len(scores) >= k and limit < np.partition(scores, len(scores) - k)[len(scores) - k]

        rows, scores = self.scored(anchor, enough)
        return self.best(rows[fits[rows]], scores[fits[rows]], k)

    def negatives(self, anchor: np.ndarray, label: int, low: np.ndarray, high: np.ndarray, k: int) -> list[list[dict]]:
        """For each window of scores the ``k`` best rows of other labels inside it."""
        fits = self.labels != label

        def enough(rows: np.ndarray, scores: np.ndarray, limit: float) -> bool:
            # The window's last place, or its lower end while places are free.
            ordered = np.r_[np.full(k, -np.inf), np.sort(scores[fits[rows]])]
            last = np.maximum(ordered[np.searchsorted(ordered, high, side="right") - k], low)
            return bool((limit < last)[low <= high].all())

        rows, scores = self.scored(anchor, enough)
        rows, scores = rows[fits[rows]], scores[fits[rows]]
        inside = [(scores >= a) & (scores <= b) for a, b in zip(low, high)]
        return [self.best(rows[i], scores[i], k) for i in inside]


def mine_negatives(
    df: DataFrame,
    anchors: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Hard negatives of the rows where ``anchors`` holds, against all rows.

    Each component ``x`` becomes ``floor(scale * x)``, and a score is the inner product with
    the anchor, highest first, ties by smaller ``id``. An anchor's positives are its first
    ``positives`` other rows of the same label. Per positive, the first ``negatives`` rows
    of other labels are returned whose score is within ``percent`` of the positive's, both
    ends included: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a NULL id, label or vector, an empty vector or a component that is NULL or
    not finite take no part; shorter vectors end in zeros. Repeated rows count each, but a
    repeated anchor is one anchor, and rows with an anchor's id are never its positives.
    Scores are exact below 2 ** 53. Every anchor visits every block of about
    ``block_rows`` rows; raise it with the executors' memory, since fewer blocks mean fewer
    copies of the anchors.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fit = df.where(F.col(id).isNotNull() & F.col(label).isNotNull() & usable(F.col(vector))).select(
        F.col(id).alias("id"), F.col(label).alias("label"), whole.alias("vector"), anchors.alias("anchors")
    )
    n, size = fit.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    blocks = blocks_for(n, block_rows)
    fit = fit.withColumn("vector", padded(F.col("vector"), size))
    rows = fit.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")).checkpoint()
    asked = (
        rows.where("anchors")
        .select(F.col("id").alias("anchor"), F.xxhash64("label", "vector").alias("print"), "label", "vector")
        .dropDuplicates(ANCHOR)
    )
    rows = rows.select("block", "id", "label", "vector")
    everywhere = lambda queries: queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    id_type = df.schema[id].dataType.simpleString()
    place = lambda keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))

    def near(lists: SortedLists, queries: pa.RecordBatch) -> pa.RecordBatch:
        of = zip(matrix(queries.column("vector")), queries.column("anchor").to_pylist(), queries.column("label").to_pylist())
        found = [lists.positives(a, i, own, positives) for a, i, own in of]
        return _answers(queries, found, id_kind)

    def hard(lists: SortedLists, queries: pa.RecordBatch) -> pa.RecordBatch:
        number, found = [], []
        of = zip(matrix(queries.column("vector")), queries.column("label").to_pylist(), queries.column("near").to_pylist())
        for k, (anchor, own, pairs) in enumerate(of):
            score = [p["score"] for p in pairs]
            low, high = (np.array(x, float) for x in ([-(-percent[0] * s // 100) for s in score], [percent[1] * s // 100 for s in score]))
            found += lists.negatives(anchor, own, low, high, negatives)
            number += [k] * len(pairs)
        pairs = queries.take(pa.array(number, pa.int64()))
        nth = [i for p in queries.column("near").to_pylist() for i in range(len(p))]
        return _answers(pairs, found, id_kind).append_column("nth", pa.array(nth, pa.int32()))

    id_kind = rows.select("id").limit(0).toArrow().schema.field("id").type
    answer = f"anchor {id_type}, print bigint, found array<struct<id: {id_type}, score: bigint>>"
    closest = (
        search(rows, everywhere(asked), blocks, SortedLists.of, near, answer)
        .select(*ANCHOR, F.inline("found"))
        .withColumn("place", place(ANCHOR))
        .where(F.col("place") <= positives)
        .groupBy(*ANCHOR)
        .agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("near"))
        .checkpoint()
    )
    pairs = closest.select(*ANCHOR, F.posexplode("near").alias("nth", "positive")).select(
        *ANCHOR, "nth", F.col("positive.id").alias("positive_id"), F.col("positive.score").alias("positive_score")
    )
    keys = [*ANCHOR, "nth"]
    return (
        search(rows, everywhere(asked.join(closest, ANCHOR)), blocks, SortedLists.of, hard, f"{answer}, nth int")
        .select(*keys, F.inline("found"))
        .withColumn("rank", place(keys))
        .where(F.col("rank") <= negatives)
        .join(pairs, keys)
        .select(
            F.col("anchor").alias("anchor_id"),
            "positive_id",
            "rank",
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )


def _answers(queries: pa.RecordBatch, found: list[list[dict]], id_kind: pa.DataType) -> pa.RecordBatch:
    pair = pa.struct([("id", id_kind), ("score", pa.int64())])
    return pa.RecordBatch.from_arrays(
        [queries.column("anchor"), queries.column("print"), pa.array(found, pa.list_(pair))], ["anchor", "print", "found"]
    )
