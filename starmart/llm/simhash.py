"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Two fingerprints link when they differ in at most ``radius`` bits.  Candidate
pairs come from 2^(radius+1)-1 tables, each keyed by the bits under one mask.
Every bit position has a vector of radius+1 binary digits, and mask v holds
the positions whose vector has an odd product with v.  At most ``radius``
vectors leave some v orthogonal to all of them, so for every linked pair at
least one mask avoids all the differing bits: no link can be missed.

Very many near copies can agree on all bits of a mask.  Where they do, masks
over the other bits divide them again, by the same rule.  A quarter of the bits
is then left to differ, so no group has more than 65,536 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import lower_words
from starmart.operators.graph import connected_components

BITS = 64
_AT_ONCE = 1 << 16
# Groups with more fingerprints than this are divided by further masks.
CROWDED = 10_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as an unsigned 64-bit integer.

    Repeated shingles count each time; a text with fewer words is one
    shingle, and a text without words has fingerprint zero.  A bit is set
    when more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = lower_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), ">u8")
    ones = sum(np.unpackbits(hashes[i:i + _AT_ONCE].view(np.uint8)).reshape(-1, BITS)
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), _AT_ONCE))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def covering_masks(radius: int, positions: Sequence[int] = range(BITS)) -> list[int]:
    """The masks of all tables for ``radius`` differing bits at ``positions``."""
    vectors = 1 << (radius + 1)
    return [sum(1 << bit for i, bit in enumerate(positions) if ((i % vectors) & v).bit_count() % 2)
            for v in range(1, vectors)]


def finer_masks(mask: int, radius: int) -> list[int]:
    """``mask`` with the covering masks of all bits that it leaves out."""
    return [mask | more for more in covering_masks(radius, [i for i in range(BITS) if not mask >> i & 1])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all ``members`` (distinct, unsigned) that reach each
    other by steps of at most ``radius`` bits; one link fewer than members."""
    links, rest = [], members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            near = np.bitwise_count(rest ^ here) <= radius
            if near.any():
                links += [(here, there) for there in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def _longs(masks: list[int]) -> Column:
    return F.array(*[F.lit(_signed(mask)) for mask in masks])


def _slots(prints: DataFrame, masks: Column) -> DataFrame:
    """Where each fingerprint lies in the table of each of its ``masks``."""
    return (prints.select("fp", F.explode(masks).alias("mask"))
            .select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key")))


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) between the ``fp`` values of ``distinct`` that keep
    every group of reachable fingerprints connected."""
    masks = covering_masks(radius)
    slots = _slots(distinct, _longs(masks))
    crowded = (slots.groupBy("mask", "key").count().where(F.col("count") > CROWDED)
               .select("mask", "key").checkpoint(eager=True))
    if not crowded.isEmpty():
        finer = F.create_map(*[c for mask in masks for c in (F.lit(_signed(mask)), _longs(finer_masks(mask, radius)))])
        divided = _slots(slots.join(crowded, ["mask", "key"], "left_semi"), finer[F.col("mask")])
        slots = slots.join(crowded, ["mask", "key"], "left_anti").unionByName(divided)
    # Different masks can have the same finer one, so a slot may get a value twice.
    shared = (slots.groupBy("mask", "key").agg(F.collect_set("fp").alias("members"))
              .where(F.size("members") > 1).select("members"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for members in batch["members"]
                     for link in spanning_links(np.asarray(members, np.int64).view(np.uint64), radius)]
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64),
                               columns=["src", "dst"])

    return shared.mapInPandas(links, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3,
                    also: dict | None = None) -> DataFrame:
    """Group ``docs`` (doc_id, text) by linked fingerprints.

    Returns one row for each input row: doc_id, fp (the fingerprint as a
    signed long), component_id (the least doc_id that links reach), group (a
    fingerprint that stands for all linked ones) and the columns of ``also``,
    expressions over ``docs`` to carry along.  Groups share a component_id
    where doc_id is NULL or repeated, but never a group.  NULL text counts as
    empty; texts without words share fingerprint zero.  A NULL doc_id is never
    the least unless its group has no other.  The session needs a checkpoint
    directory.
    """
    also = also or {}
    simhash = F.pandas_udf(lambda texts: pd.Series([_signed(fingerprint(t, shingle)) for t in texts],
                                                   dtype="int64"), "long")
    prints = (docs.select("doc_id", simhash("text").alias("fp"), *[c.alias(n) for n, c in also.items()])
              .checkpoint(eager=True))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    linked = connected_components(link_fingerprints(distinct.select("fp"), radius))
    groups = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("group"))
    least = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    return (prints.join(groups.join(least, "group").select("fp", "component_id", "group"), "fp")
            .select("doc_id", "fp", "component_id", "group", *also))


def deduplicate(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the
    least doc_id (of rows that share it, the one with the least text hash).
    Columns are those of ``docs``; an empty table stays empty."""
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    found = near_duplicates(docs, shingle, radius, also={"text_key": text_key})
    # One group's members may be very many, so each group keeps a single minimum.
    keep = (found.groupBy("group")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "text_key")).alias("k"))
            .select(F.col("k.doc_id").alias("_id"), F.col("k.text_key").alias("_key")))
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), text_key.alias("_key"))
    return (keyed.join(keep, keyed["_id"].eqNullSafe(keep["_id"]) & (keyed["_key"] == keep["_key"]), "left_semi")
            .dropDuplicates(["_id", "_key"]).select("doc.*"))
