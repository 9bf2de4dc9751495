"""Integrity checks.  Each returns the offending rows; an empty result is a pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values that occur in more than one row or have a NULL part.

    NULL parts group together.  ``count_name`` counts the rows per value.
    """
    any_null = None
    for c in key:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name))
            .where((F.col(count_name) > 1) | any_null))


def orphans(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``fact`` with a non-NULL key that has no row in ``dim``."""
    keys = [on] if isinstance(on, str) else list(on)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return fact.where(present).join(dim.select(*keys).distinct(), on=keys, how="left_anti")


def unknown_values(referring: DataFrame, column: str, referred: DataFrame, referred_column: str,
                   reference: str) -> DataFrame:
    """Foreign-key check: non-NULL ``column`` values with no ``referred_column``
    row, counted per value as ``(reference, value, row_count)``."""
    targets = referred.select(F.col(referred_column).alias("_value")).distinct()
    return (referring.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .join(targets, "_value", "left_anti")
            .select(F.lit(reference).alias("reference"),
                    F.col("_value").cast("long").alias("value"), "row_count"))


def ambiguous_keys(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                   member_count: str = "member_count", usage_count: str = "ballot_rows") -> DataFrame:
    """Natural key values that ``fact`` uses and that match several ``dim`` rows.

    Duplicates that no fact row uses are not reported.  ``usage_count``
    counts the fact rows using each value.
    """
    keys = [on] if isinstance(on, str) else list(on)
    repeated = (dim.groupBy(*keys).agg(F.count(F.lit(1)).alias(member_count))
                .where(F.col(member_count) > 1))
    usage = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias(usage_count))
    return repeated.join(usage, on=keys, how="inner")


def too_long(df: DataFrame, widths: Mapping[str, int], table: str = "",
             count_name: str = "row_count") -> DataFrame:
    """Text values longer than their declared width in characters.

    One row per (column, value): ``column_name`` is ``table.column``,
    ``length`` the value's length in code points, ``count_name`` the number
    of rows holding it.
    """
    prefix = f"{table}." if table else ""
    parts = []
    for column, width in widths.items():
        parts.append(
            df.where(F.char_length(column) > width)
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias(count_name))
            .select(F.lit(prefix + column).alias("column_name"), "value",
                    F.char_length("value").cast("int").alias("length"), count_name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
