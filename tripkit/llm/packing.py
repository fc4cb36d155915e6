"""Packing: cut a stream of tokenized documents into training sequences.

Each task strings its documents together in order and chooses where sequences end, by
dynamic programming over the document and sentence ends: the cost of a plan is the
padding of its sequences plus a penalty for every cut that truncates a document or a
sentence. The best plan up to a cut needs only the cheapest earlier cut within one
sequence length, which a monotone queue yields in constant time.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SENTENCE_CUT = 2  # cost of ending a sequence at a sentence's end, in padding tokens
HARD_CUT = 6  # cost of ending it inside a sentence
HARD_STEP = 16  # such cuts are offered every so many tokens of a long sentence
PLAN_TOKENS = 1 << 20  # tokens planned at once

PIECES = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The split rule looks ahead from every character of a run of white space, for which the
# fast encoder's regular expressions run out of stack on very long ones.
LONG_BLANK = re.compile(r"\s{10000}")


def _byte_of() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable bytes stand
    for themselves, the others for the characters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Encoder:
    """A byte-level BPE tokenizer, given as the JSON text of a ``tokenizers`` file.

    Ids are those of that library's ``encode`` without added special tokens; special tokens
    spelled out in a text count as themselves. The same vocabulary in a faster encoder
    yields them for all texts but those with very long runs of white space.
    """

    def __init__(self, file: str):
        self.file = file
        about, byte = json.loads(file), _byte_of()
        known = {bytes(map(byte.__getitem__, token)): rank for token, rank in about["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in about["added_tokens"]}
        self.bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=known, special_tokens=self.special)
        # Per token id, whether the token closes a sentence or a line.
        self.closes = np.zeros(self.bpe.max_token_value + 1, bool)
        self.closes[[rank for token, rank in known.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True

    @cached_property
    def plain(self) -> Tokenizer:
        return Tokenizer.from_str(self.file)

    def ids(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return self.plain.encode(text, add_special_tokens=False).ids
        if any(token in text for token in self.special):
            return self.bpe.encode(text, allowed_special="all")
        return self.bpe.encode_ordinary(text)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, one after the other, and the number of ids of each text."""
        ids = [np.array(self.ids(t), np.uint32) for t in texts]
        return np.concatenate(ids), np.array([len(x) for x in ids])


def plan_cuts(places: np.ndarray, penalties: np.ndarray, capacity: int) -> np.ndarray:
    """The cheapest choice of sequence ends among ``places``, the last one included.

    ``places`` are increasing token counts from the start, at most ``capacity`` apart.
    """
    costs, best = [0], [0]
    queue = deque([(0, 0, 0)])  # cost + place, place, number; costs increase along the queue
    for k, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist()), 1):
        while queue[0][1] < place - capacity:
            queue.popleft()
        through, _, previous = queue[0]
        cost = through + capacity - place + penalty
        best.append(previous)
        costs.append(cost)
        while queue and queue[-1][0] >= cost + place:
            queue.pop()
        queue.append((cost + place, place, k))
    cuts, k = [], len(places)
    while k:
        cuts.append(places[k - 1])
        k = best[k]
    return np.array(cuts[::-1], np.int64)


def _candidates(doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where a sequence may end, and what ending it there costs."""
    soft = np.union1d(doc_ends, sentence_ends)
    gaps = np.diff(soft, prepend=0)
    extra = np.maximum(gaps - 1, 0) // HARD_STEP
    nth = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    hard = np.repeat(soft - gaps, extra) + nth * HARD_STEP
    places = np.union1d(soft, hard)
    costs = np.full(len(places), HARD_CUT)
    costs[np.searchsorted(places, sentence_ends)] = SENTENCE_CUT
    costs[np.searchsorted(places, doc_ends)] = 0
    return places, costs


def pack(
    df: DataFrame,
    tokenizer: str,
    id: str = "doc_id",
    text: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens, in order.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer; each document is its token
    ids followed by ``end_id``. Returns one row per piece of a document that lies
    in one sequence: ``id``, ``start`` and ``length`` within the document's tokens,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and the piece's
    ``ids`` as little-endian 32-bit numbers. A sequence is its pieces by ``offset``,
    padded to ``capacity``; each task leaves at most one sequence part-filled.

    A NULL or empty text is a document of one token; very long ones run over many
    sequences; repeated rows are packed each. Documents never move between tasks, so
    nothing is shuffled and a task holds about a million tokens, besides one batch.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        closes = encoder.closes
        next_sequence = TaskContext.get().partitionId() << 33
        ids = np.zeros(0, np.uint32)
        docs: list = []  # document ids of the tokens in hand, and per document:
        size = np.zeros(0, np.int64)  # its tokens in hand
        done = np.zeros(0, np.int64)  # its tokens that earlier sequences took

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal ids, docs, size, done, next_sequence
            ends = np.cumsum(size)
            places, costs = _candidates(ends, np.flatnonzero(closes[ids[:-1]]) + 1)
            cuts = plan_cuts(places, costs, capacity)
            if not last:
                cuts = cuts[:-1]  # the last sequence may still grow
            if not len(cuts):
                return
            stop = cuts[-1]
            bounds = np.union1d(np.r_[0, cuts], ends[ends < stop])
            at, length = bounds[:-1], np.diff(bounds)
            doc = np.searchsorted(ends, at, side="right")
            sequence = np.searchsorted(cuts, at, side="right")
            start = at - (ends - size)[doc] + done[doc]
            data = pa.py_buffer(ids[:stop].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([docs[d] for d in doc.tolist()], kind),
                    *map(pa.array, (start, length, (size + done)[doc], sequence + next_sequence, at - np.r_[0, cuts][sequence])),
                    pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((4 * bounds).astype(np.int32).tobytes()), data]),
                ],
                names,
            )
            next_sequence += len(cuts)
            open_ = int(np.searchsorted(ends, stop, side="right"))
            taken = np.maximum(stop - (ends - size)[open_:], 0)
            ids, docs, size, done = ids[stop:], docs[open_:], size[open_:] - taken, done[open_:] + taken

        for batch in batches:
            kind = batch.column(0).type
            texts = batch.column(1).to_pylist()
            for some in _parts(texts):
                new, counts = encoder.encode([t or "" for t in texts[some]])
                ids = np.r_[ids, np.insert(new, np.cumsum(counts), end_id)]
                docs += batch.column(0)[some].to_pylist()
                size = np.r_[size, counts + 1]
                done = np.r_[done, np.zeros(len(counts), np.int64)]
                if len(ids) >= PLAN_TOKENS:
                    yield from cut(last=False)
        if len(ids):
            yield from cut(last=True)

    names = [id, *(f.split()[0] for f in PIECES.split(", "))]
    return df.select(id, text).mapInArrow(pieces, f"`{id}` {df.schema[id].dataType.simpleString()}, {PIECES}")


def _parts(texts: list[str | None], chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of ``texts`` of about ``chars`` characters."""
    start = total = 0
    for k, text in enumerate(texts, 1):
        total += len(text or "")
        if total >= chars or k == len(texts):
            yield slice(start, k)
            start, total = k, 0


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """The worker's encoder, kept from one task to the next."""
    return Encoder(tokenizer)
