"""Pack tokenized examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples) and loss-bearing
tokens. The open sequence repeatedly takes the waiting piece whose size vector has the largest
dot product with the room that is left. When no piece fits, one is cut to fill the sequence.

Each Spark task packs the examples that it reads, so nothing is shuffled and a lost task is
simply packed again. A sequence that closes early is stored as a few sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vellum.llm.text import groups
from vellum.llm.tokens import encoder

#: Pieces that wait for a place at the same time, per task.
WAITING = 256


@dataclass
class Piece:
    """Part of an example: its ids from `start` on, of which the first `silent` bear no loss."""

    key: object
    start: int
    ids: np.ndarray
    silent: int
    total: int

    def size(self) -> tuple[int, int, int]:
        return len(self.ids), 1, max(0, len(self.ids) - self.silent)

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head = Piece(self.key, self.start, self.ids[:at], min(self.silent, at), self.total)
        return head, Piece(self.key, self.start + at, self.ids[at:], max(0, self.silent - at), self.total)


def binary_lengths(total: int) -> list[int]:
    """The powers of two that add up to `total`, largest first."""
    return [1 << b for b in reversed(range(total.bit_length())) if total >> b & 1]


class Packer:
    """Places pieces into sequences; `add` and `finish` yield each closed sequence."""

    def __init__(self, tokens: int, segments: int, loss: int):
        self.limits = np.array([tokens, segments, loss], np.float64)
        self.waiting: list[Piece] = []
        self.sizes = np.zeros((0, 3))

    def add(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        tokens, _, loss = self.limits
        for piece in pieces:
            while len(piece.ids) > tokens or piece.size()[2] > loss:
                head, piece = piece.cut(int(min(tokens, loss + piece.silent)))
                yield from self._closed([head])
            if len(piece.ids):
                self.waiting.append(piece)
            if len(self.waiting) >= 2 * WAITING:
                yield from self._place(WAITING)
        yield from self._place(WAITING)

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._place(0)

    def _place(self, keep: int) -> Iterator[list[Piece]]:
        """Fill sequences until at most `keep` pieces wait."""
        if len(self.waiting) <= keep:
            return
        sizes = np.array([p.size() for p in self.waiting], np.float64) / self.limits
        free = np.ones(len(sizes), bool)
        while free.sum() > keep:
            room, chosen = np.ones(3), []
            while free.any() and room[0] > 0 and room[1] > 1e-9:
                fits = free & (sizes <= room + 1e-9).all(axis=1)
                if fits.any():
                    best = int(np.argmax(np.where(fits, sizes @ room, -1.0)))
                    chosen.append(self.waiting[best])
                    free[best] = False
                    room = room - sizes[best]
                    room[np.abs(room) < 1e-9] = 0
                    continue
                longest = int(np.argmax(np.where(free, sizes[:, 0], -1.0)))
                piece = self.waiting[longest]
                tokens, _, loss = np.rint(room * self.limits).astype(int)
                at = min(tokens, loss + piece.silent)
                if at > 0:
                    head, rest = piece.cut(int(at))
                    chosen.append(head)
                    self.waiting[longest] = rest
                    sizes[longest] = np.array(rest.size()) / self.limits
                break
            yield from self._closed(chosen)
        self.waiting = [p for p, left in zip(self.waiting, free.tolist()) if left]

    def _closed(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        total = sum(len(p.ids) for p in pieces)
        if total == self.limits[0]:
            yield pieces
            return
        for length in binary_lengths(total):
            sequence = []
            while length:
                piece = pieces[0]
                if len(piece.ids) > length:
                    piece, pieces[0] = piece.cut(length)
                else:
                    pieces = pieces[1:]
                sequence.append(piece)
                length -= len(piece.ids)
            yield sequence


def pack(
    examples: DataFrame,
    tokenizer: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    end_id: int = 1,
    max_tokens: int = 2048,
    max_segments: int = 128,
    max_loss: int | None = None,
) -> DataFrame:
    """Tokenize every example, append `end_id` and place all ids into sequences.

    Returns a row per piece: the key, `start` (ids of the example before it), `length`, `ids`
    (unsigned 32-bit little-endian), `doc_tokens` (ids of the whole example), `loss_tokens`,
    `sequence_id` and `offset` within the sequence. Every id lies in exactly one piece.

    With `prompt`, that column's ids come first in an example and bear no loss. `max_loss`
    limits the loss-bearing ids of a sequence (default: no limit beyond `max_tokens`).
    A NULL or empty text gives only the end id. Equal keys are packed as separate examples.
    Other columns are ignored.
    """
    limits = (max_tokens, max_segments, max_loss or max_tokens)
    schema = T.StructType([
        T.StructField(key, examples.schema[key].dataType),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("loss_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = encoder(tokenizer), Packer(*limits)
        number = TaskContext.get().partitionId() << 36

        def rows(sequences: Iterator[list[Piece]], kind: pa.DataType) -> pa.RecordBatch:
            nonlocal number
            pieces, sequence_ids, offsets = [], [], []
            for sequence in sequences:
                at = 0
                for piece in sequence:
                    pieces.append(piece)
                    sequence_ids.append(number)
                    offsets.append(at)
                    at += len(piece.ids)
                number += 1
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([p.key for p in pieces], kind),
                    pa.array([p.start for p in pieces], pa.int64()),
                    pa.array([len(p.ids) for p in pieces], pa.int64()),
                    pa.array([p.ids.astype("<u4").tobytes() for p in pieces], pa.binary()),
                    pa.array([p.total for p in pieces], pa.int64()),
                    pa.array([p.size()[2] for p in pieces], pa.int64()),
                    pa.array(sequence_ids, pa.int64()),
                    pa.array(offsets, pa.int64()),
                ],
                names=schema.names,
            )

        kind = pa.int64()
        for batch in batches:
            kind = batch.column(0).type
            prompts = _encoded(coder, batch.column(2)) if prompt else None
            for texts in groups(batch.column(1)):
                keys = batch.column(0).slice(texts.first, len(texts)).to_pylist()
                ids, offsets = coder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype(np.uint32)
                offsets = offsets + np.arange(len(offsets))
                pieces = []
                for i, example in enumerate(keys):
                    own, silent = ids[offsets[i] : offsets[i + 1]], 0
                    if prompts:
                        before = next(prompts)
                        own, silent = np.concatenate([before, own]), len(before)
                    pieces.append(Piece(example, 0, own, silent, len(own)))
                yield rows(packer.add(pieces), kind)
        coder.forget()
        yield rows(packer.finish(), kind)

    return examples.select(key, text, *[prompt] * bool(prompt)).mapInArrow(run, schema)


def _encoded(coder, column: pa.Array) -> Iterator[np.ndarray]:
    for texts in groups(column):
        ids, offsets = coder.encode(texts)
        for i in range(len(texts)):
            yield ids[offsets[i] : offsets[i + 1]]
