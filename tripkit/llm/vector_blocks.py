"""Searches over blocks of vectors: a task holds one block's rows and streams queries by.

Rows and queries carry the number of a block. Spark deals both by it, rows first, so a
task needs memory for one block at a time, however many queries pass through.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def padded(vector: Column, size: int) -> Column:
    """``vector`` with zeros up to ``size`` components."""
    return F.concat(vector, F.array_repeat(F.lit(0.0), F.lit(size) - F.size(vector)))


def blocks_for(rows: int, block_rows: int = BLOCK_ROWS) -> int:
    return max(1, math.ceil(rows / block_rows))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search(
    rows: DataFrame,
    queries: DataFrame,
    blocks: int,
    prepare: Callable[[pa.Table], object],
    answer: Callable[[object, pa.RecordBatch], pa.RecordBatch],
    result: str,
) -> DataFrame:
    """What ``answer`` finds for every query in the rows of the query's block.

    Both frames have an int column ``block``. ``prepare`` turns a block's rows into what
    ``answer`` searches; that gets a batch of queries at a time. Columns of one frame that
    the other lacks are NULL there. A block without rows answers no query.
    """
    both = rows.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ready = None, [], None
        for batch in batches:
            number = batch.column("block").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((number[1:] != number[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(number)]):
                if b == a:
                    continue
                if number[a] != block:
                    block, held, ready = number[a], [], None
                if not asks[a]:
                    held.append(batch.slice(a, b - a))
                    continue
                if held:
                    ready, held = prepare(pa.Table.from_batches(held)), []
                if ready is not None:
                    yield answer(ready, batch.slice(a, b - a))

    return both.repartitionById(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(run, result)
