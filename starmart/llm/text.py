"""What the text operators agree on: words, byte-wise lower case, and splits."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.runtime import path_join

# Words are separated by spaces and the control characters from tab to
# carriage return; every other character belongs to a word.
BLANKS = r"\x20\x09-\x0D"
WORD = re.compile(rf"[^{BLANKS}]+")


def lower_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text`` with only A-Z lower-cased; none for NULL."""
    # Bytes split at exactly the blanks above, unlike text.
    return (text or "").encode().lower().split()


def slices(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose ``text`` has about ``size`` bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
    for start, end in zip([0, *cuts], [*cuts, len(ends)]):
        yield batch.slice(start, end - start)


def hash_words(words: list[bytes]) -> np.ndarray:
    """The XXH64 values of ``words`` as unsigned 64-bit integers."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def bucket_of(column: str | Column, buckets: int) -> Column:
    """A stable bucket of a value, by the CRC-32 of its text (NULL as empty)."""
    value = F.col(column) if isinstance(column, str) else column
    return F.crc32(F.coalesce(value.cast("string"), F.lit("")).cast("binary")) % buckets


def uniform(*columns) -> Column:
    """A repeatable number from 0 (inclusive) to 1 for the given values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(path_join(input_dir, "documents.parquet"))
