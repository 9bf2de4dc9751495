"""Packing token sequences into fixed windows by best-fit decreasing.

Documents longer than a window are cut into full windows and a rest.  Each
partition then places its pieces, longest first, into the open window with
the least room that still holds them, found in a segment tree indexed by
remaining room.  Partitions pack on their own, and large ones in blocks, so
nothing is shuffled and at most a few windows of each block stay part-filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmart.llm.tokens import encoder

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
          " sequence_id long, offset long")
# Bits of a sequence id that number the windows of one partition.
_LOCAL_BITS = 33
# Tokens that are packed at once, 64 MB of them.
_BLOCK = 1 << 24


class RoomTree:
    """Open windows by remaining room, 1 to ``size``; finds the tightest fit."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        if room:
            self._windows[room].append(window)
            self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room >= length."""
        node = self._leaves + length
        if not self._count[node]:
            # Climb until a subtree to the right holds a window, then descend
            # to its leftmost one.
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return room, self._windows[room].pop()


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window number and the offset in it for pieces of ``lengths``, each
    from 1 to ``window``."""
    rooms, opened = RoomTree(window), 0
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = rooms.take(length)
        if found is None:
            found, opened = (window, opened), opened + 1
        room, number = found
        where[i], offset[i] = number, window - room
        rooms.add(room - length, number)
    return where, offset


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, with_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    A document is the ids of its whole text and ``end_id``; NULL text counts
    as empty, so every row has at least one token.  Returns one row for each
    piece: doc_id, start (its document's ids before it), length, ids_crc32 (of
    its ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset (in that sequence, without gaps from 0), and with
    ``with_ids`` the ids themselves.  Rows that repeat are packed each on their
    own.
    """
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4")
        cut, held, tokens, first = [], [], 0, TaskContext.get().partitionId() << _LOCAL_BITS

        def packed() -> pa.RecordBatch:
            nonlocal first
            columns = [pa.array(values, pa.int64()) for values in zip(*cut)]
            where, offset = best_fit(columns[2].to_numpy(), window)
            columns += [pa.array(first + where), pa.array(offset)]
            first += int(where.max()) + 1
            if with_ids:
                ends = np.cumsum([0, *map(len, held)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(held).view(np.int32)))
            return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.concatenate([encode(text), end])
                for at in range(0, len(ids), window):
                    part = ids[at:at + window]
                    cut.append((doc_id, at, len(part), zlib.crc32(part), len(ids)))
                    if with_ids:
                        held.append(part)
                tokens += len(ids)
                if tokens >= _BLOCK:
                    yield packed()
                    cut, held, tokens = [], [], 0
        if cut:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(partition, schema)
