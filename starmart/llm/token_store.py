"""Token ids of a corpus in patched frame-of-reference blocks.

Ids are stored in document order.  A block of 1,024 ids is kept as its
minimum and the differences to it, packed at the width that holds the given
percentile of them; the few wider ones are exceptions, listed with their
positions and their high bits.  A segment is one binary value with an index
of its blocks' starts, so any block can be read without the ones before it.
Segments are rows of a Parquet table, which gives atomic writes and lets any
store that Spark reaches hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tokens import encoder

BLOCK = 1024
_ROWS, _LANES = 32, BLOCK // 32
SEGMENT_IDS = 1 << 20

SEGMENTS = ("part int, first_id long, n_ids long, doc_ids array<long>, doc_tokens array<long>,"
            " payload binary")
_ARROW = pa.schema([("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                    ("payload", pa.binary())])


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack (n, 32, lanes) values of ``width`` bits into (n, width, lanes) words."""
    out = np.zeros((len(values), width, _LANES), np.uint32)
    for row in range(_ROWS):
        word, bit = divmod(row * width, 32)
        out[:, word] |= values[:, row] << np.uint32(bit)
        if bit + width > 32:
            out[:, word + 1] |= values[:, row] >> np.uint32(32 - bit)
    return out


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(packed), _ROWS, _LANES), np.uint32)
    mask = np.uint32((1 << width) - 1)
    for row in range(_ROWS if width else 0):
        word, bit = divmod(row * width, 32)
        out[:, row] = packed[:, word] >> np.uint32(bit)
        if bit + width > 32:
            out[:, row] |= packed[:, word + 1] << np.uint32(32 - bit)
        out[:, row] &= mask
    return out


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _exception_slots(starts: np.ndarray, widths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where the exceptions of consecutive blocks lie, behind each block's words."""
    order = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(starts + widths * _LANES, counts) + 2 * order


def encode_segment(ids: np.ndarray, percentile: float = 90.0) -> bytes:
    """One segment: header (ids, blocks), minima, widths, exception counts,
    block starts, then for each block its packed words and its exceptions."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[:len(ids)] = ids
    padded[len(ids):] = ids[-1] if len(ids) else 0
    values = padded.reshape(blocks, BLOCK)
    lowest = values.min(axis=1) if blocks else np.zeros(0, np.uint32)
    values = values - lowest[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    widths = (_bit_length(np.partition(values, rank, axis=1)[:, rank]) if blocks else np.zeros(0)).astype(np.int64)
    # A shift by the full 32 bits is undefined, so full-width blocks have no high part.
    high = np.where(widths[:, None] < 32, values >> np.minimum(widths, 31).astype(np.uint32)[:, None], 0)
    block_no, position = np.nonzero(high)
    counts = np.bincount(block_no, minlength=blocks)
    starts = np.concatenate([[0], np.cumsum(widths * _LANES + 2 * counts)]).astype(np.int64)
    body = np.zeros(int(starts[-1]), np.uint32)
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        if width:
            low = values[chosen] & np.uint32((1 << width) - 1)
            words = _pack(low.reshape(-1, _ROWS, _LANES), width).reshape(len(chosen), -1)
            body[starts[chosen][:, None] + np.arange(width * _LANES)] = words
    at = _exception_slots(starts[:-1], widths, counts)
    body[at], body[at + 1] = position, high[block_no, position]
    index = np.concatenate([[len(ids), blocks], lowest, widths, counts, starts]).astype("<u4")
    return index.tobytes() + body.astype("<u4").tobytes()


def decode_segment(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; all by default)."""
    words = np.frombuffer(data, "<u4")
    n, blocks = int(words[0]), int(words[1])
    index, body = words[2:3 + 4 * blocks].astype(np.int64), words[3 + 4 * blocks:]
    lowest, widths, counts, starts = (index[i * blocks:(i + 1) * blocks][first:last] for i in range(4))
    out = np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        at = starts[rows][:, None] + np.arange(width * _LANES)
        out[rows] = _unpack(body[at].reshape(len(rows), width, _LANES), width).reshape(len(rows), BLOCK)
    row, at = np.repeat(np.arange(len(widths)), counts), _exception_slots(starts, widths, counts)
    out[row, body[at]] |= body[at + 1] << widths[row].astype(np.uint32)
    out += lowest.astype(np.uint32)[:, None]
    return out.reshape(-1)[:max(0, n - first * BLOCK)]


def write_tokens(docs: DataFrame, location: str, tokenizer: str, end_id: int,
                 segment_ids: int = SEGMENT_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and store their ids at ``location`` in
    ascending doc_id order (NULL first; rows that share an id by a hash of text).

    Each document is followed by ``end_id``; NULL text counts as empty.
    Segments hold whole documents and close once they have ``segment_ids``
    ids, so a task holds one segment at a time.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4")
        part, done, held, ids, tokens = 0, 0, 0, [], []

        def segment() -> pa.RecordBatch:
            row = {"part": part, "first_id": done, "n_ids": held, "doc_ids": ids,
                   "doc_tokens": [len(t) for t in tokens], "payload": encode_segment(np.concatenate(tokens))}
            return pa.RecordBatch.from_pylist([row], _ARROW)

        for batch in batches:
            for part, doc_id, text in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "text"))):
                tokens.append(np.concatenate([encode(text), end]))
                ids.append(doc_id)
                held += len(tokens[-1])
                if held >= segment_ids:
                    yield segment()
                    done, held, ids, tokens = done + held, 0, [], []
        if tokens:
            yield segment()

    # Rows that share an id are told apart by a hash, as the range boundaries
    # are sampled to the driver and texts may be long.
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    (ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(segments, SEGMENTS)
     .write.option("compression", "none").parquet(location))


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Per document of a store: doc_id, start (ids of all documents before
    it), n_tokens and ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers), all taken from the decoded ids."""
    stored = spark.read.schema(SEGMENTS).parquet(location)
    # One row per written partition: a running total over it is bounded.
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = sizes.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = decode_segment(row["payload"]), np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                checks = [zlib.crc32(part.astype("<u4")) for part in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": row["before"] + row["first_id"] + ends - lengths,
                    "n_tokens": lengths, "ids_crc32": pa.array(checks, pa.int64())})

    return (stored.join(F.broadcast(before), "part")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))
