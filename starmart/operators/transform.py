"""Staging, projection, filter and join operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stage(template: DataFrame, extra_columns: Mapping[str, T.DataType | str],
          rows: DataFrame | None = None) -> DataFrame:
    """An empty copy of ``template`` widened by NULL ``extra_columns``, with
    ``rows`` appended by column name (their missing columns become NULL)."""
    empty = template.limit(0).withColumns(
        {name: F.lit(None).cast(t) for name, t in extra_columns.items()})
    if rows is None:
        return empty
    return empty.unionByName(rows, allowMissingColumns=True)


def conform(df: DataFrame, mapping: Mapping[str, str], schema: T.StructType) -> DataFrame:
    """Pick, rename, order and cast columns to ``schema``.

    ``mapping`` names the source column of each target field; fields not in
    it are taken from the column of the same name.
    """
    return df.select(*[F.col(mapping.get(f.name, f.name)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def slice_by(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Keep rows matching every condition.  A list or tuple value means "one
    of"; any other value means equality.  NULL never matches."""
    cond: Column = F.lit(True)
    for name, value in conditions.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            cond = cond & F.col(name).isin(list(value))
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def same_value(left: str, right: str) -> Column:
    """Two columns hold the same value; NULL never equals anything."""
    return F.col(left) == F.col(right)


def where_same(df: DataFrame, left: str, right: str) -> DataFrame:
    """Keep rows where two columns are equal; NULL never equals anything."""
    return df.where(same_value(left, right))


def enrich(df: DataFrame, lookups: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Inner-join each lookup in turn; rows without a match drop out."""
    for lookup, on in lookups:
        df = df.join(lookup, on=on, how="inner")
    return df


def present_in(df: DataFrame, other: DataFrame, on: str | Sequence[str],
               carry: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other``.

    Without ``carry`` this is a semi join and never multiplies rows.  With
    ``carry`` the distinct (key, carry) combinations of ``other`` are joined,
    one output row per combination.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not carry:
        return df.join(other.select(*keys), on=keys, how="left_semi")
    return df.join(other.select(*keys, *carry).distinct(), on=keys, how="inner")


def members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``: the grain of a dimension."""
    return df.select(*columns).distinct()
