"""Removing passages that earlier documents already have.

A passage is a window of consecutive words.  Almost all windows occur once, so
a count-min sketch filters first: every partition counts hashes of its windows
in fixed rows of cells, and the cells of all partitions are added up.  A cell
can only overestimate, so a window whose cells stayed below two is certainly
unique.  A second pass groups only the other windows, by 96 bits of their own
hashes: they are dealt out and sorted once, and the first document of each is
the one that keeps it.

Windows of very many documents would crowd one task.  The sketch shows which
these are, so they are counted first, and the few most frequent ones are looked
up where they occur instead of being dealt out.

The sketch counts a window under the least hash among its shorter runs of
words.  Equal windows agree on it, and neighbouring windows mostly share it, so
it needs a fraction of the cells that the windows themselves would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import hash_words, slices

# Words of the runs that stand for a window in the sketch.
RUN = 6
# The sketch has two rows of 2^27 cells, dealt out in slices to be added up.
# Larger rows filter better where a corpus has over a billion words.
CELL_BITS, SLICE_BITS, ROWS = 27, 22, 2
_SLICES = 1 << (CELL_BITS - SLICE_BITS)
_AT_ONCE = 1 << 21
# Windows of at least so many documents are looked up, the most frequent first.
FREQUENT, LOOKED_UP = 1000, 1 << 18
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` consecutive words with these hashes."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:n + i]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


class Windows:
    """All windows of ``size`` words within one text each: the number of the
    ``text``, the ``place`` of the first word, and ``least``, the least hash
    among the runs in it, which stands for it in the sketch.  NULL has none."""

    def __init__(self, texts: pa.Array, size: int):
        found = [(text or b"").split() for text in texts.cast(pa.binary()).to_pylist()]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self._words, self._size = hash_words(list(chain.from_iterable(found))), size
        text = np.repeat(np.arange(len(found)), lengths)
        place = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        run, count = min(RUN, size), max(0, len(text) - size + 1)
        short = _runs(self._words, run)
        least = short[:count].copy()
        for i in range(1, size - run + 1):
            np.minimum(least, short[i:count + i], out=least)
        self._whole = np.flatnonzero((place + size <= lengths[text])[:count])
        self.text, self.place, self.least = text[self._whole], place[self._whole], least[self._whole]

    def names(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen windows by two hashes, of 64 and of 32 bits."""
        at = self._whole[chosen]
        check = _runs((self._words ^ (self._words >> np.uint64(29))) * _MIX, self._size)[at]
        return _runs(self._words, self._size)[at].view(np.int64), (check >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _cells(hashes: np.ndarray) -> list[np.ndarray]:
    """The cell of each hash in each row of the sketch."""
    return [(hashes >> np.uint64(64 - CELL_BITS * (row + 1))) & np.uint64((1 << CELL_BITS) - 1)
            for row in range(ROWS)]


def sketch_repeats(docs: DataFrame, size: int) -> np.ndarray:
    """Two bits for each cell of the merged sketch: whether it counted two or
    more, and FREQUENT or more.  A window counts once for each document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def partial() -> pa.RecordBatch:
            slices, cells = [], []
            for row, of_row in enumerate(_cells(np.concatenate(held))):
                of_row.sort()
                edges = np.searchsorted(of_row, np.arange(1, _SLICES, dtype=np.uint64) << np.uint64(SLICE_BITS))
                slices += range(row * _SLICES, (row + 1) * _SLICES)
                cells += [(part & np.uint64((1 << SLICE_BITS) - 1)).astype("<u4").tobytes()
                          for part in np.split(of_row, edges)]
            return pa.RecordBatch.from_pydict({"slice": pa.array(slices, pa.int32()), "cells": pa.array(cells, pa.binary())})

        for batch in batches:
            for part in slices(batch):
                windows = Windows(part["text"], size)
                text, least = windows.text, windows.least
                # Neighbours mostly agree; what is left is told apart by text.
                new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))[:len(least)]
                own = least[new] ^ (text[new].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                held.append(least[new][np.unique(own, return_index=True)[1]])
                total += len(held[-1])
                if total >= _AT_ONCE:
                    yield partial()
                    held, total = [], 0
        if total:
            yield partial()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, current = None, None

        def repeated() -> pa.RecordBatch:
            bits = [np.packbits(counts >= least, bitorder="little").tobytes() for least in (2, FREQUENT)]
            return pa.RecordBatch.from_pydict({"slice": pa.array([current], pa.int32()), "bits": [b"".join(bits)]})

        for batch in batches:
            for number, cells in zip(batch["slice"].to_pylist(), batch["cells"]):
                if number != current:
                    if current is not None:
                        yield repeated()
                    counts, current = np.zeros(1 << SLICE_BITS, np.uint32), number
                np.add.at(counts, np.frombuffer(cells.as_buffer(), "<u4"), 1)
        if current is not None:
            yield repeated()

    merged = (docs.select("text").mapInArrow(count, "slice int, cells binary")
              .repartition(ROWS * _SLICES, "slice").sortWithinPartitions("slice")
              .mapInArrow(merge, "slice int, bits binary"))
    bits = np.zeros((2, ROWS * _SLICES, 1 << (SLICE_BITS - 3)), np.uint8)
    for row in merged.toLocalIterator():
        bits[:, row["slice"]] = np.frombuffer(row["bits"], np.uint8).reshape(2, -1)
    return bits.reshape(2, ROWS, -1)


def in_cells(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the bits of all cells of each hash are set."""
    out = np.ones(len(hashes), bool)
    for of_row, cells in zip(bits, _cells(hashes)):
        out &= (of_row[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return out


def frequent_windows(docs: DataFrame, size: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of at most LOOKED_UP windows that FREQUENT documents or more
    have, sorted, and the least doc_id of each."""
    if not bits.any():
        return np.zeros(0, _NAME), np.zeros(0, np.int64)
    sketch = docs.sparkSession.sparkContext.broadcast(bits)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def counted() -> pa.Table:
            groups = pa.concat_tables(held).group_by(["window", "hash"], use_threads=False).aggregate([("n", "sum"), ("first", "min")])
            return groups.rename_columns({"n_sum": "n", "first_min": "first"}).select(["window", "hash", "n", "first"])

        for batch in batches:
            for part in slices(batch):
                found = Windows(part["text"], size)
                chosen = np.flatnonzero(in_cells(found.least, sketch.value))
                window, check = found.names(chosen)
                held.append(pa.table({"window": window, "hash": check, "n": np.ones(len(chosen), np.int64),
                                      "first": part["doc_id"].take(pa.array(found.text[chosen]))}))
                if sum(map(len, held)) >= _AT_ONCE:
                    held = [counted()]
                    if len(held[0]) >= _AT_ONCE // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from counted().to_batches()

    counted = (docs.select("doc_id", "text").mapInArrow(windows, "window long, hash int, n long, first long").groupBy("window", "hash")
               .agg(F.sum("n").alias("n"), F.min("first").alias("first")).where((F.col("n") >= FREQUENT) & F.col("first").isNotNull()))
    rows = counted.orderBy(F.desc("n")).limit(LOOKED_UP).select("window", "hash", "first").toArrow()
    names = _named(*(rows[c].to_numpy() for c in ("window", "hash")))
    order = np.argsort(names)
    return names[order], rows["first"].to_numpy()[order]


_NAME = np.dtype([("window", np.int64), ("hash", np.int32)])


def _named(window: np.ndarray, check: np.ndarray) -> np.ndarray:
    names = np.zeros(len(window), _NAME)
    names["window"], names["hash"] = window, check
    return names


def _later_places(docs: DataFrame, size: int) -> DataFrame:
    """The windows that also start in an earlier document: doc_id, row and an
    array of places.

    Neighbouring windows with the same least run are dealt out together, by that
    run, so the rest of a row is there once for several windows.
    """
    bits = sketch_repeats(docs, size)
    context = docs.sparkSession.sparkContext
    repeated, frequent = context.broadcast(bits[0]), context.broadcast(frequent_windows(docs, size, bits[1]))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = frequent.value
        for batch in batches:
            for part in slices(batch):
                found = Windows(part["text"], size)
                chosen = np.flatnonzero(in_cells(found.least, repeated.value))
                names, of = _named(*found.names(chosen)), found.text[chosen]
                settled = np.zeros(len(chosen), bool)
                if len(known):
                    at = np.minimum(np.searchsorted(known, names), len(known) - 1)
                    is_known = known[at] == names
                    later = is_known & (_ids(part["doc_id"])[of] > first[at])
                    keep = later | ~is_known
                    names, of, settled, chosen = names[keep], of[keep], later[keep], chosen[keep]
                place, least = found.place[chosen], found.least[chosen]
                # What is settled needs no company, so its rows go anywhere.
                least = np.where(settled, found.least[chosen] * _MIX + of.astype(np.uint64), least).view(np.int64)
                new = np.append(True, (least[1:] != least[:-1]) | (of[1:] != of[:-1]) | (place[1:] != place[:-1] + 1)
                                | (settled[1:] != settled[:-1]))[:len(chosen)]
                starts = np.flatnonzero(new)
                ends = pa.array(np.append(starts, len(chosen)).astype(np.int32))
                # A settled row has places but no names to compare.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least[starts]), pa.array(settled[starts]), part["doc_id"].take(pa.array(of[starts])),
                     part["row"].take(pa.array(of[starts])), pa.array(place[starts].astype(np.int32)),
                     pa.ListArray.from_arrays(ends, pa.array(names["window"])), pa.ListArray.from_arrays(ends, pa.array(names["hash"]))],
                    ["least", "settled", "doc_id", "row", "place", "windows", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The windows of the last run so far, sorted, with their first documents.
        run, seen, first = None, np.zeros(0, _NAME), np.zeros(0, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            least, of = batch["least"].to_numpy(), pc.list_parent_indices(batch["windows"]).to_numpy()
            names = _named(pc.list_flatten(batch["windows"]).to_numpy(), pc.list_flatten(batch["hashes"]).to_numpy())
            ids = _ids(batch["doc_id"])[of]
            going_on = least[0] == run
            before = len(seen) if going_on else 0
            # Rows come by document, so a window's first one is the least.
            every, all_ids = np.concatenate([seen[:before], names]), np.concatenate([first[:before], ids])
            order = np.lexsort((np.arange(len(every)), every["hash"], every["window"]))
            new = np.append(True, every[order][1:] != every[order][:-1])
            earliest = np.empty(len(every), np.int64)
            earliest[order] = all_ids[order][np.maximum.accumulate(np.where(new, np.arange(len(every)), 0))]
            later = (ids > earliest[before:]) | batch["settled"].to_numpy(zero_copy_only=False)[of]
            last = np.append(np.full(before, least[0] == least[-1]), least[of] == least[-1])
            kept = order[new & last[order]]
            run, seen, first = least[-1], every[kept], all_ids[kept]

            place = np.arange(len(of)) - np.flatnonzero(np.append(True, of[1:] != of[:-1]))[of] + batch["place"].to_numpy()[of]
            counts = np.bincount(of[later], minlength=len(batch))
            rows = np.flatnonzero(counts)
            ends = np.append(0, np.cumsum(counts[rows])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows)), batch["row"].take(pa.array(rows)),
                 pa.ListArray.from_arrays(ends, pa.array(place[later].astype(np.int32)))], ["doc_id", "row", "places"])

    return (docs.mapInArrow(candidates, "least long, settled boolean, doc_id long, row int, place int, windows array<long>, hashes array<int>")
            .repartition("least").sortWithinPartitions("least", F.col("doc_id").asc_nulls_last())
            .mapInArrow(compare, "doc_id long, row int, places array<int>"))


def _ids(doc_ids: pa.Array) -> np.ndarray:
    """Document ids as numbers; NULL is greater than any other."""
    return pc.fill_null(doc_ids, np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` (doc_id, text) with a struct column ``unique`` for its text.

    Fields: n_words, n_removed and kept (the words left, joined by blanks).  A
    word goes if a window of ``size`` words that covers it also starts in a
    document with a smaller doc_id; windows are those of the input, not of
    what is left.  NULL text has no words.  Rows that share a doc_id do not
    take words from each other; a NULL doc_id is greater than any other.
    """
    # Rows that share a doc_id are told apart by their texts.
    keyed = docs.withColumns({"_doc_id": F.col("doc_id").cast("long"), "_row": F.hash("text")})
    later = _later_places(keyed.select(F.col("_doc_id").alias("doc_id"), F.col("_row").alias("row"), "text"), size)
    places = later.groupBy(F.col("doc_id").alias("_of"), F.col("row").alias("_of_row")).agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("_places"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(text, starts, size) for text, starts in zip(texts, places)],
                            columns=["n_words", "n_removed", "kept"])

    same = F.col("_doc_id").eqNullSafe(F.col("_of")) & (F.col("_row") == F.col("_of_row"))
    return (keyed.join(places, same, "left")
            .withColumn("unique", keep("text", "_places")).select(*docs.columns, "unique"))


def without(text: str | None, places: np.ndarray | None, size: int) -> tuple[int, int, str]:
    """How many words ``text`` has, how many the windows that start at
    ``places`` cover, and the other words joined by blanks."""
    words = (text or "").encode().split()
    if places is None or not len(places):
        return len(words), 0, b" ".join(words).decode()
    edges = np.zeros(len(words) + 1, np.int64)
    edges[places] += 1
    np.subtract.at(edges, np.asarray(places) + size, 1)
    keep = np.cumsum(edges[:-1]) == 0
    kept = [word for word, stays in zip(words, keep.tolist()) if stays]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()
