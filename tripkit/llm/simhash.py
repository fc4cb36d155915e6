"""SimHash near-duplicates: fingerprints, links within a few bits, and their groups.

Fingerprints are 64-bit majority votes over hashed word shingles. To find those within
``max_bits`` of each other, each is embedded as the bit counts of its 32 two-bit
segments. The Manhattan distance of two embeddings never exceeds the fingerprints' bit
distance, so a range join on the embeddings loses no link: the 32 coordinates are laid
out as blocks, and two points within ``max_bits`` of each other agree on all but
``max_bits`` blocks, that is, they share a cell in at least one projection of the grid.
Candidates of a cell are then held against the Manhattan bound and verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.graph import connected_components

SEED = 42
CHUNK = 100_000  # shingles whose bits are counted at once
FRONTIER = 256  # reached members of a cell compared with the rest at once
CROWDED = 2048  # members left after so many groups, from which on a cell is split
ODD = 0x5555555555555555


def _shingles(text: bytes, size: int) -> list[bytes]:
    words = text.lower().split()
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[k:] for k in range(size)))))


def _majority(hashes: list[int]) -> int:
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = np.array(hashes[at : at + CHUNK], ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprint(df: DataFrame, text: str = "text", into: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """Add ``into`` (bigint), the SimHash of each whole text's ``shingle``-word shingles.

    ASCII letters are lower-cased and words are split at ASCII white space; a shingle is
    hashed by XXH64 with seed 42. A text with fewer words is one shingle, and one without
    words, or NULL, has fingerprint 0. A bit is set when more than half of the hashes
    have it. The value is the 64 bits as a signed number.
    """

    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = np.zeros(len(column), np.uint64)
            for i, value in enumerate(column.cast(pa.binary()).to_pylist()):
                hashes = [xxhash.xxh64_intdigest(s, SEED) for s in _shingles(value or b"", shingle)]
                out[i] = _majority(hashes)
            yield pa.array(out.view(np.int64))

    return df.withColumn(into, F.arrow_udf(fingerprints, "bigint")(F.col(text)))


def _unary_counts(x: np.ndarray) -> np.ndarray:
    """Set bits of each of the 32 two-bit segments of ``x``, in unary: 00, 01 or 11.

    Written this way, the Manhattan distance of two embeddings is the number of bits in
    which they differ.
    """
    odd, one = np.uint64(ODD), np.uint64(1)
    above = x >> one
    return ((x | above) & odd) | ((x & above & odd) << one)


def _projections(max_bits: int, extra: int = 3) -> list[int]:
    """Masks over the embedding: every choice of ``extra`` blocks out of ``extra`` +
    ``max_bits``, as signed numbers."""
    edges = np.linspace(0, 32, max_bits + extra + 1).round().astype(int)
    blocks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = (sum(chosen) for chosen in combinations(blocks, extra))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _cell_links(cell: np.ndarray, max_bits: int, split: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join up the members of one cell that chains of near pairs connect.

    Members are reached breadth first, each by one link, so a cell of n members yields
    fewer than n links, however many near pairs it holds. A crowded cell of many groups is
    split by bits once the first ones are found.
    """
    point = _unary_counts(cell)
    left = np.arange(len(cell))
    groups = 0
    while len(left) > 1:
        if split and groups == FRONTIER and len(left) > CROWDED:
            yield from _links_by_bits(cell[left], max_bits)
            return
        groups += 1
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            a, reached = reached[:FRONTIER], reached[FRONTIER:]
            near = np.bitwise_count(point[a, None] ^ point[None, left]) <= max_bits  # Manhattan bound
            near &= np.bitwise_count(cell[a, None] ^ cell[None, left]) <= max_bits
            found = near.any(axis=0)
            if found.any():
                yield cell[a[near[:, found].argmax(axis=0)]], cell[left[found]]
                reached, left = np.concatenate([reached, left[found]]), left[~found]


def _links_by_bits(cell: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within a crowded cell, whose members share bit counts but may share few bits.

    Near fingerprints agree on all bits of some projection, just as their embeddings do, so
    dealing the members by their bits in every projection parts most of the others.
    """
    for mask in np.array(_projections(max_bits)).view(np.uint64):
        part = cell & mask
        order = np.argsort(part)
        new = np.flatnonzero(np.diff(part[order])) + 1
        yield from _links(np.r_[0, new], np.r_[new, len(cell)], cell[order], max_bits, split=False)


def _links(
    starts: np.ndarray, ends: np.ndarray, fp: np.ndarray, max_bits: int, split: bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each of the given stretches of ``fp``, as parts of two columns."""
    pairs = starts[ends - starts == 2]
    close = np.bitwise_count(_unary_counts(fp[pairs]) ^ _unary_counts(fp[pairs + 1])) <= max_bits
    close &= np.bitwise_count(fp[pairs] ^ fp[pairs + 1]) <= max_bits
    yield fp[pairs[close]], fp[pairs[close] + 1]
    for s in np.flatnonzero(ends - starts > 2):
        yield from _cell_links(fp[starts[s] : ends[s]], max_bits, split)


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(a, b)``: links between distinct fingerprints at ``max_bits`` bits or fewer.

    ``fingerprints`` has one non-NULL bigint column of distinct values. Not every near
    pair is listed, but the links join exactly the same fingerprints into groups.
    """
    (name,) = fingerprints.columns
    value = F.col(name)
    odd = F.lit(ODD)
    above = F.shiftrightunsigned(value, 1)
    counts = (
        value.bitwiseOR(above).bitwiseAND(odd).bitwiseOR(F.shiftleft(value.bitwiseAND(above).bitwiseAND(odd), 1))
    )
    cells = F.array(
        *[F.struct(F.lit(i).alias("view"), counts.bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(_projections(max_bits))]
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(view: np.ndarray, cell: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            new = np.flatnonzero((view[1:] != view[:-1]) | (cell[1:] != cell[:-1])) + 1
            found = list(_links(np.r_[0, new], np.r_[new, len(fp)], fp, max_bits))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"]
            )

        held: list[np.ndarray] = []  # the last cell may go on in the next batch
        for batch in batches:
            view, cell, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            fp = fp.view(np.uint64)
            if held:
                view, cell, fp = (np.concatenate(x) for x in zip(held, (view, cell, fp)))
            if not len(fp):
                continue
            same = (view == view[-1]) & (cell == cell[-1])
            last = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            if last:
                yield links_of(view[:last], cell[:last], fp[:last])
            held = [view[last:], cell[last:], fp[last:]]
        if held:
            yield links_of(*held)

    return (
        fingerprints.select(F.explode(cells).alias("c"), value.alias("fp"))
        .select("c.view", "c.cell", "fp")
        .repartition("view", "cell")
        .sortWithinPartitions("view", "cell", "fp")
        .mapInArrow(link, "a bigint, b bigint")
        .distinct()
    )


def near_groups(df: DataFrame, id: str = "doc_id", fingerprint: str = "fingerprint", max_bits: int = 3) -> DataFrame:
    """``(fingerprint, group, component_id)``: the group that chains of links form.

    ``group`` is the group's smallest fingerprint, ``component_id`` its smallest ``id``,
    NULL when all its rows have a NULL ``id``. One row per distinct fingerprint, so any
    number of exact copies costs one row.
    """
    distinct = df.groupBy(F.col(fingerprint).alias("fingerprint")).agg(F.min(id).alias("smallest")).checkpoint()
    groups = connected_components(
        distinct.select(F.col("fingerprint").alias("node")), near_links(distinct.select("fingerprint"), max_bits)
    ).withColumnRenamed("component", "group")
    member = distinct.join(groups, F.col("fingerprint") == F.col("node")).select("fingerprint", "smallest", "group")
    smallest = member.groupBy("group").agg(F.min("smallest").alias("component_id"))
    return member.join(smallest, "group").select("fingerprint", "group", "component_id")


def drop_near_duplicates(
    df: DataFrame, id: str = "doc_id", text: str = "text", max_bits: int = 3, shingle: int = 3
) -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each group, one row with the
    smallest ``id`` stays (a NULL ``id`` counts as largest), with all its columns; of
    several with that ``id``, one with the smallest hash.

    Rows are told apart by 128 bits of hashes of their id and text, so ``df`` may list them
    in another order each time it is read. Of rows equal in both, any one stays.
    """
    key = ["__a", "__b"]
    hashed = df.withColumns({k: F.xxhash64(F.lit(k), F.col(id), F.col(text)) for k in key})
    prints = (
        add_fingerprint(hashed.select(*key, F.col(id).alias("id"), F.col(text).alias("text")), shingle=shingle)
        .groupBy(*key, "id", "fingerprint")
        .agg(F.count("*").alias("copies"))
        .checkpoint()
    )
    row = F.struct(F.col("id").isNull().alias("unknown"), "id", *key, "copies")
    first = (
        prints.join(near_groups(prints, "id", max_bits=max_bits), "fingerprint")
        .groupBy("group")
        .agg(F.min(row).alias("row"))
        .select("row.*")
        .checkpoint()
    )
    repeated = first.where("copies > 1")
    kept = hashed.join(first.where("copies = 1"), key, "left_semi")
    if not repeated.isEmpty():
        kept = kept.union(hashed.join(repeated, key, "left_semi").dropDuplicates(key))
    return kept.drop(*key)
