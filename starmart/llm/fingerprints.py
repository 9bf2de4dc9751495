"""Order-independent document fingerprints that can be updated.

A fingerprint is the sum of one wide vector for each paragraph (line), every
coordinate modulo a power of two.  The order of paragraphs does not matter,
and adding or taking away a paragraph's vector gives the fingerprint of the
edited text without reading the rest.

A paragraph's vector has two parts.  Four coordinates are hashes of the whole
paragraph, so fingerprints agree only where the paragraphs do.  The others
count, for each bit of a 64-bit hash, the short phrases of the paragraph that
set it; these move little when a text changes little, which gives a measure of
likeness.  All functions build Spark SQL columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAP = r"[ \t\x0B\f\r]"
# A phrase ends with the first word whose last character has an odd code, or
# with the fourth word, so phrases beyond an edit stay the same.
_ODD = r"[!#%')+\-/13579;=?ACEGIKMOQSUWY\[\]_acegikmoqsuwy{}]"
_PHRASE = rf"(?:\S++{_GAP}++){{0,3}}?\S*{_ODD}(?!\S)|\S++(?:{_GAP}++\S++){{0,3}}+"

# The coordinates of a vector: hashes, the number of phrases, and for each hash
# bit how many phrases set it.  All are modulo 2^62, so that sums of two fit a
# long and counts never wrap.
_HASHES, _BITS = 4, 64
_MASK, _HALF = (1 << 62) - 1, 1 << 61
# Within one text two bits are counted at a time, 32 bits apart: a string has
# less than 2^31 bytes, and a phrase with its gap takes two.
_PAIR = 0x0000000100000001


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text as an array of longs; NULL counts as empty."""
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    paragraphs = F.filter(F.split(whole, "\n"), lambda p: p != "")
    phrases = F.transform(F.regexp_extract_all(whole, F.lit(_PHRASE), F.lit(0)), lambda p: F.xxhash64(p))
    # Arrays of one element hold a value that is used several times below.
    hashes = F.transform(F.array(paragraphs), lambda ps: F.transform(
        F.sequence(F.lit(1), F.lit(_HASHES)), lambda i: _sum(ps, lambda p: F.xxhash64(i, p).bitwiseAND(_MASK))))[0]
    counts = F.transform(F.array(phrases), lambda hs: F.concat(F.array(F.size(hs).cast("long")), F.flatten(F.transform(
        F.transform(F.sequence(F.lit(0), F.lit(_BITS // 2 - 1)), lambda i: F.aggregate(
            hs, F.lit(0).cast("long"), lambda total, h: total + F.call_function("shiftrightunsigned", h, i).bitwiseAND(_PAIR))),
        lambda pair: F.array(pair.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(pair, 32))))))[0]
    return F.concat(hashes, counts)


def _sum(items: Column, value: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0).cast("long"), lambda total, item: (total + value(item)).bitwiseAND(_MASK))


def add(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of the paragraphs behind ``a`` and ``b`` together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(_MASK))


def subtract(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs behind ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(_MASK))


def as_text(value: str | Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.lower(F.array_join(F.transform(value, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _signs(value: str | Column) -> Column:
    """For each hash bit, how many more phrases set it than not."""
    def signed(count: Column) -> Column:
        return (count + _HALF).bitwiseAND(_MASK) - _HALF

    return F.transform(F.array(value), lambda v: F.transform(
        F.slice(v, _HASHES + 2, _BITS), lambda count: (2 * signed(count) - signed(F.get(v, F.lit(_HASHES)))).cast("double")))[0]


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1.

    It estimates the cosine between their phrase counts, with a standard error
    of about an eighth.  Equal fingerprints have likeness 1.
    """
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda t, p: t + p)

    def cosine(pair: Column) -> Column:
        size = F.sqrt(dot(pair[0], pair[0]) * dot(pair[1], pair[1]))
        return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(pair[0], pair[1]) / size))).otherwise(0.0)

    found = F.transform(F.array(F.array(_signs(a), _signs(b))), cosine)[0]
    return F.when(F.array_join(a, ",") == F.array_join(b, ","), 1.0).otherwise(found)
