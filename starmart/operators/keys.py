"""Surrogate keys and strict key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.runtime import BROADCAST_MAX_ROWS, lookup_side

# Bits of monotonically_increasing_id that hold the row position in a partition.
_ROW_BITS = 33


def add_surrogate_key(df: DataFrame, name: str, order_by: Sequence[str], *,
                      start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` without gaps, in
    ascending ``order_by`` (NULLs first, text by code point).

    Distributed: rows are range-partitioned on the ordering and sorted inside
    each partition, then reliably checkpointed so that the sampled range
    boundaries cannot change between evaluations.  A row's key is the number
    of rows in earlier partitions plus its position in its own partition.
    Only one small row per partition is combined on one task.  The session
    needs a checkpoint directory.
    """
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = (df.repartitionByRange(num_partitions, *ordering) if num_partitions
              else df.repartitionByRange(*ordering))
    fixed = ranged.sortWithinPartitions(*ordering).checkpoint(eager=True)

    positioned = fixed.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a running total over it is bounded in size.
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    # The offsets have one row per partition, a size bounded by the plan.
    return (positioned.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + position + F.lit(start)).cast("long"))
            .drop("_part", "_mono", "_offset"))


def key_stats(dim: DataFrame, on: Sequence[str], key: str,
              carry: Sequence[str] = ()) -> DataFrame:
    """One row per natural key value of ``dim``: the number of members that
    carry it (``_members``) and, when exactly one does, its key and ``carry``
    columns."""
    unique = F.count(F.lit(1)) == 1
    return dim.groupBy(*on).agg(
        F.count(F.lit(1)).alias("_members"),
        F.when(unique, F.min(key)).alias(key),
        *[F.when(unique, F.min(c)).alias(c) for c in carry],
    )


def lookup_key(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], key: str, *,
               status: str | None = None, carry: Sequence[str] = (),
               broadcast_max_rows: int = BROADCAST_MAX_ROWS, unique: bool = False) -> DataFrame:
    """Resolve a natural key to a surrogate key, like a scalar subquery.

    Every row of ``fact`` is kept.  ``key`` is set when exactly one member of
    ``dim`` matches on all ``on`` columns (exact equality; NULL never
    matches), and NULL otherwise.  When ``status`` is given, that column
    says ``'resolved'``, ``'unresolved'`` (no member) or ``'ambiguous'``
    (several members).  A plain left join would instead multiply rows.

    The lookup side has one row per natural key value.  It is broadcast after
    counting that it has at most ``broadcast_max_rows`` rows, and else joined by
    shuffle (see :func:`starmart.runtime.lookup_side`).  ``unique`` declares that ``dim`` is already unique on ``on`` (as a
    dimension numbered at that grain is), which saves the grouping step.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if unique:
        stats = dim.select(*keys, key, *carry).withColumn("_members", F.lit(1))
    else:
        stats = key_stats(dim, keys, key, carry)
    out = fact.join(lookup_side(stats, broadcast_max_rows), on=keys, how="left")
    if status:
        out = out.withColumn(
            status,
            F.when(F.col("_members").isNull(), F.lit("unresolved"))
            .when(F.col("_members") > 1, F.lit("ambiguous"))
            .otherwise(F.lit("resolved")),
        )
    return out.drop("_members")
