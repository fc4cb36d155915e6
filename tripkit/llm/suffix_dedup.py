"""Removal of repeated passages, byte by byte, by prefix doubling over text suffixes.

Every byte position gets a rank for the 1, 2, 4, ... bytes that start there, each from
the pair of ranks half as long, up to the length that counts as a repeat. Ranks are
64-bit fingerprints, so pairing them needs no global sort; Spark only has to compare
ranks across the corpus, each beside a second fingerprint, and it does so twice, dropping
positions as soon as their prefix turns out to be unique:

1. after 32 bytes, for sampled positions: of all 32-byte strings in a window, the one
   with the smallest rank. Equal windows sample the same string, whatever surrounds them;
2. at full length, for the windows whose sample other blocks share in another context.

Documents are dealt into blocks by ranges of their id, so that a string seen in an
earlier block starts earlier. A block sends each rank once, however often it holds it, so
no string, however common, brings more rows to one task than there are blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
SAMPLE = 32  # bytes of a sampled string
MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
BYTE_RANK, BYTE_VALUE = np.random.default_rng(20240302).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
PLACE = int(MIX[0])  # odd, so that it has an inverse modulo 2 ** 64
MESSAGE = "to_part int, part int, step int, data binary"


def _pair(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """Ranks of the strings that join each string of ``left`` to the one ``step`` later."""
    n = max(len(right) - step, 0)
    out = left[:n] * MIX[0]
    out ^= out >> np.uint64(31)
    out += right[step : step + n]
    out *= MIX[1]
    out ^= out >> np.uint64(29)
    return out


def _prefix_ranks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all ``SAMPLE``-byte strings and of all ``length``-byte strings."""
    rank, covered = BYTE_RANK[data], 1
    while covered < length:
        step = min(covered, length - covered)
        rank = _pair(rank, rank, step)
        covered += step
        if covered == SAMPLE:
            sampled = rank
    return sampled, rank


def _smallest(rank: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` ranks in a row."""
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        rank = np.minimum(rank[: len(rank) - step], rank[step:])
        covered += step
    return rank


@dataclass
class _Block:
    """One block's documents in order, with the ranks of all their windows."""

    ids: list
    texts: list[bytes]
    starts: np.ndarray  # where each document's bytes start
    place: np.ndarray  # every window's first byte
    rank: np.ndarray  # its rank at full length
    run: np.ndarray  # its run: windows in a row with one sample
    samples: np.ndarray  # the block's distinct samples, in order
    sample: np.ndarray  # each run's number among them
    context: np.ndarray  # per sample the rank of its run, or 0 where its runs differ

    @classmethod
    def of(cls, docs: pa.Table, length: int) -> _Block:
        ids = docs.column("id").to_pylist()
        texts = [t or b"" for t in docs.column("text").cast(pa.binary()).to_pylist()]
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, texts[i]))
        ids, texts = [ids[i] for i in order], [texts[i] for i in order]
        sizes = np.array([len(t) for t in texts], np.int64)
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(texts), np.uint8)
        sampled, rank = _prefix_ranks(data, length)
        sampled = _smallest(sampled, length - SAMPLE + 1)[: len(rank)]
        inside = np.ones(len(rank), bool)
        for end in np.unique(starts[1:]).tolist():
            inside[max(0, end - length + 1) : end] = False
        place, rank, sampled = np.flatnonzero(inside), rank[inside], sampled[inside]
        first = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (sampled[1:] != sampled[:-1])][: len(place)])
        size = np.diff(np.r_[first, len(place)])
        # A run is shorter than a window, or periodic: its ends and size tell its content.
        content = (rank[first] * MIX[0]) ^ (rank[first + size - 1] * MIX[2]) ^ size.astype(np.uint64)
        content[size > length] = 0
        samples, sample = np.unique(sampled[first] * MIX[1], return_inverse=True)
        context = np.zeros(len(samples), np.uint64)
        context[sample] = content
        context[sample[context[sample] != content]] = 0
        return cls(ids, texts, starts, place, rank, np.repeat(np.arange(len(first)), size), samples, sample, context)

    def open_windows(self, answers: np.ndarray) -> np.ndarray:
        """Windows to compare at full length: other blocks hold their sample in other
        contexts, and no earlier block holds all of their run."""
        return np.flatnonzero((answers == 2)[self.sample][self.run])

    def second_prints(self, windows: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of the windows' strings that do not depend on their ranks: sums of
        a random value per byte, times a power that tells its place in the string. The
        upper 32 bits are kept, which mix best."""
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        powers = lambda base: np.cumprod(np.full(len(data), base, np.uint64))
        sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUE[data] * powers(PLACE))]
        at = self.place[windows]
        prints = (sums[at + length] - sums[at]) * powers(pow(PLACE, -1, 1 << 64))[at]
        return (prints >> np.uint64(32)).astype(np.uint32)


def _messages(block: int, step: int, parts: int, values: np.ndarray, more: np.ndarray) -> pa.Table:
    """Sorted ``values``, each with its entry of ``more``, dealt to ``parts`` ranges of
    equal width; ranges without a value get no message."""
    high, low, n = values >> np.uint64(32), values & np.uint64(0xFFFFFFFF), np.uint64(parts)
    to_part = (high * n + (low * n >> np.uint64(32))) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, to_part[1:] != to_part[:-1]][: len(values)])
    sizes = np.diff(np.r_[first, len(values)])
    words = lambda x: x.view(np.uint32).reshape(len(values), x.itemsize // 4)
    return _table(to_part[first], np.full(len(first), block), step, np.hstack([words(values), words(more)]), sizes)


def _table(to_part: np.ndarray, part: np.ndarray, step: int, data: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """Messages that hold the next ``sizes`` rows of ``data`` each."""
    width = data.itemsize * (data.shape[1] if data.ndim == 2 else 1)
    ends = np.r_[0, np.cumsum(sizes * width)].astype(np.int64)
    cut = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes())])
    numbers = (pa.array(x.astype(np.int32)) for x in (to_part, part, np.full(len(sizes), step)))
    return pa.table([*numbers, cut.cast(pa.binary())], ["to_part", "part", "step", "data"])


def _joined(messages: pa.Table, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(messages.column("data").to_pylist()), kind)


def _answers(replies: pa.Table, step: int) -> np.ndarray:
    """What the other side found for each value that a block sent in ``step``, in order."""
    return _joined(replies.filter(pa.compute.equal(replies.column("step"), step)).sort_by("part"), np.uint8)


def _compare(messages: pa.Table) -> pa.Table:
    """Hold all blocks' ranks of one range against each other.

    In step 1 a value comes with its context. Bit 0 of an answer says whether an earlier
    block has it in the same context, bit 1 whether any two blocks have it in different
    ones. In step 2 it comes with its second fingerprint, and bit 0 says whether an earlier
    block has both.
    """
    messages = messages.sort_by("part")
    step = messages.column("step")[0].as_py()
    kind = np.dtype([("value", np.uint64), ("more", np.uint64 if step == 1 else np.uint32)])
    sent = _joined(messages, kind)
    order = np.lexsort((sent["more"], sent["value"]))
    value, more = sent["value"][order], sent["more"][order]
    other = np.r_[True, value[1:] != value[:-1]]
    new = other | np.r_[True, more[1:] != more[:-1]]
    found = (~new).astype(np.uint8)
    if step == 1:
        found[more == 0] = 0
        group = np.cumsum(other) - 1
        found |= ((np.bincount(group, new | (more == 0)) > 1)[group] << 1).astype(np.uint8)
    answers = np.empty_like(found)
    answers[order] = found
    sizes = pa.compute.binary_length(messages.column("data")).to_numpy() // kind.itemsize
    return _table(messages.column("part").to_numpy(), messages.column("to_part").to_numpy(), step, answers, sizes)


def _repeated(block: _Block, replies: pa.Table) -> np.ndarray:
    """First bytes of all windows that also start earlier in the corpus."""
    answers = _answers(replies, 1)
    found = (answers & 1).astype(bool)[block.sample][block.run]
    open_ = block.open_windows(answers)
    number = np.unique(block.rank[open_], return_inverse=True)[1]
    found[open_[_answers(replies, 2)[number] == 1]] = True
    # Within the block: all but the first window of each rank that occurs twice.
    ordered = np.sort(block.rank)
    twice = np.zeros(1 << 22, bool)
    twice[ordered[1:][ordered[1:] == ordered[:-1]] >> np.uint64(42)] = True
    maybe = np.flatnonzero(twice[block.rank >> np.uint64(42)])
    order = maybe[np.argsort(block.rank[maybe], kind="stable")]
    found[order[1:][block.rank[order[1:]] == block.rank[order[:-1]]]] = True
    return block.place[found]


def _cut(block: _Block, repeated: np.ndarray, length: int, kind: pa.DataType) -> pa.Table:
    doc = np.searchsorted(block.starts, repeated, side="right") - 1
    new = np.r_[True, (np.diff(repeated) > length) | (np.diff(doc) > 0)][: len(repeated)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(repeated)][: len(first)] - 1
    spans: list[list] = [[] for _ in block.texts]
    for d, a, b in zip(doc[first].tolist(), repeated[first].tolist(), (repeated[last] + length).tolist()):
        at = int(block.starts[d])
        spans[d].append({"start": a - at, "end": b - at})
    kept = []
    for text, cut in zip(block.texts, spans):
        edges = [0, *(e for s in cut for e in (s["start"], s["end"])), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.table(
        [
            pa.array(block.ids, kind),
            pa.array([len(t) for t in block.texts], pa.int64()),
            pa.array(spans, pa.list_(span)),
            pa.array(kept, pa.binary()),
        ],
        ["id", "n_bytes", "removed", "kept"],
    )


def remove_repeats(df: DataFrame, id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Remove from each text the bytes that lie in a repeated ``length``-byte string.

    A string is a repeat when it also starts earlier: in a row with a smaller ``id`` (a
    number; NULL comes first, rows with one ``id`` in order of their text), or earlier in
    the same text. Returns one row per row of ``df``: ``id``, ``n_bytes``, ``removed`` (the
    removed byte spans, in order and apart), and ``kept``, the remaining UTF-8 bytes, which
    a cut may leave inside a character. NULL texts are empty. Strings are compared by
    96 bits of fingerprints, and matches never cross texts.

    The texts are shuffled once, and each later step reads that shuffle again.
    """
    if length < SAMPLE:
        raise ValueError(f"length must be at least {SAMPLE}")
    slim = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    n_bytes = slim.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, math.ceil(n_bytes / BLOCK_BYTES))
    shares = [k / parts for k in range(1, parts)]
    bounds = slim.agg(F.percentile_approx("id", shares or [0.5], 20 * parts + 10_000)).first()[0] or []
    edges = np.array(sorted(set(bounds)) if shares else [])

    def block_number(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(int(edges[0]) if len(edges) else 0).to_numpy(zero_copy_only=False)
        number = np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, np.searchsorted(edges, known, side="left"))
        return pa.array(number.astype(np.int32))

    numbered = F.arrow_udf(block_number, "int")(F.col("id"))
    docs = slim.select(numbered.alias("part"), "id", "text")
    blocks = docs.groupBy("part")
    kind = docs.limit(0).toArrow().schema.field("id").type

    def sample(table: pa.Table) -> pa.Table:
        block = _Block.of(table, length)
        return _messages(table.column("part")[0].as_py(), 1, parts, block.samples, block.context)

    def full(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block.of(table, length)
        open_ = block.open_windows(_answers(replies, 1))
        values, first = np.unique(block.rank[open_], return_index=True)
        return _messages(table.column("part")[0].as_py(), 2, parts, values, block.second_prints(open_[first], length))

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block.of(table, length)
        return _cut(block, _repeated(block, replies), length, kind)

    by_range = lambda messages: messages.groupBy("to_part").applyInArrow(_compare, MESSAGE)
    first = by_range(blocks.applyInArrow(sample, MESSAGE))
    second = by_range(blocks.cogroup(first.groupBy("to_part")).applyInArrow(full, MESSAGE))
    result = f"id {docs.schema['id'].dataType.simpleString()}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return blocks.cogroup(first.union(second).groupBy("to_part")).applyInArrow(cut, result).withColumnRenamed("id", id)
