"""Star joins, denormalisation and grouped aggregation over a star."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.runtime import lookup_side

# Aggregates that can be computed in two steps (per fact-key group first, then
# per report group) and how the second step combines the first.
_PARTIAL = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
_FINAL = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its surrogate key column."""

    df: DataFrame
    key: str

    def attributes(self) -> list[str]:
        return [c for c in self.df.columns if c != self.key]


@dataclass
class Star:
    """A fact table and its named dimensions, joined on surrogate keys."""

    fact: DataFrame
    dimensions: Mapping[str, Dimension] = field(default_factory=dict)

    def owner(self, column: str) -> str | None:
        """The dimension holding ``column``, or None for a fact column."""
        if column in self.fact.columns:
            return None
        for name, dim in self.dimensions.items():
            if column in dim.attributes():
                return name
        raise KeyError(f"no fact or dimension column named {column!r}")

    def _dim_side(self, name: str, columns: Sequence[str]) -> DataFrame:
        # Only the key and the needed attributes are read.
        dim = self.dimensions[name]
        return lookup_side(dim.df.select(dim.key, *[c for c in dict.fromkeys(columns) if c != dim.key]))

    def join(self, names: Sequence[str], fact: DataFrame | None = None) -> DataFrame:
        """The fact inner-joined to each named dimension on its key."""
        out = self.fact if fact is None else fact
        for name in names:
            dim = self.dimensions[name]
            out = out.join(self._dim_side(name, dim.attributes()), dim.key, "inner")
        return out

    def flatten(self, columns: Sequence[str], fact: DataFrame | None = None) -> DataFrame:
        """One row per fact with the requested fact and dimension columns.

        Only the dimensions that hold a requested attribute are joined, each
        with just the columns asked for.
        """
        out = self.fact if fact is None else fact
        wanted: dict[str, list[str]] = {}
        for c in columns:
            owner = self.owner(c)
            if owner is not None:
                wanted.setdefault(owner, []).append(c)
        for name, attrs in wanted.items():
            out = out.join(self._dim_side(name, attrs), self.dimensions[name].key, "inner")
        return out.select(*columns)

    def aggregate(self, by: Sequence[str], measures: Mapping[str, tuple[str, str]], *,
                  fact_where: Column | None = None, where: Column | None = None,
                  where_columns: Sequence[str] = ()) -> DataFrame:
        """Grouped aggregation over the star, pre-aggregated before the joins.

        ``measures`` maps an output name to ``(function, column)`` with
        function ``count``, ``sum``, ``min`` or ``max`` and column a fact
        column or ``*``; ``min``/``max`` may also take a dimension attribute
        (for example to carry a value the group key determines), and
        ``count_distinct`` takes either (NULLs are not counted).
        ``fact_where`` filters facts before anything else; ``where`` filters
        on dimension attributes (listed in ``where_columns``) after the joins.

        Facts are first aggregated per (fact group columns, needed dimension
        keys), which shrinks the rows to join and removes key skew, because
        every dimension key then appears at most once per group.
        """
        fact = self.fact if fact_where is None else self.fact.where(fact_where)
        dim_attrs: dict[str, list[str]] = {}
        fact_by: list[str] = []
        for c in [*by, *where_columns]:
            owner = self.owner(c)
            if owner is None:
                if c not in fact_by:
                    fact_by.append(c)
            else:
                dim_attrs.setdefault(owner, [])
                if c not in dim_attrs[owner]:
                    dim_attrs[owner].append(c)
        partials, finals = [], []
        for out_name, (fn, column) in measures.items():
            owner = None if column == "*" else self.owner(column)
            if fn == "count_distinct":
                if owner is None:
                    if column not in fact_by:
                        fact_by.append(column)
                else:
                    dim_attrs.setdefault(owner, [])
                    if column not in dim_attrs[owner]:
                        dim_attrs[owner].append(column)
                finals.append(F.count_distinct(F.col(column)).alias(out_name))
                continue
            if owner is None:
                src = F.lit(1) if column == "*" else F.col(column)
                partials.append(_PARTIAL[fn](src).alias(f"_p_{out_name}"))
                final = _FINAL[fn](F.col(f"_p_{out_name}"))
                if fn == "count":
                    final = final.cast("long")
                finals.append(final.alias(out_name))
            else:
                if fn not in ("min", "max"):
                    raise ValueError(f"{fn} of dimension attribute {column!r} is not additive")
                dim_attrs.setdefault(owner, [])
                if column not in dim_attrs[owner]:
                    dim_attrs[owner].append(column)
                finals.append(_FINAL[fn](F.col(column)).alias(out_name))
        keys = [self.dimensions[n].key for n in dim_attrs]
        pre = fact.groupBy(*fact_by, *keys).agg(*partials) if partials else \
            fact.select(*fact_by, *keys).distinct()
        for name, attrs in dim_attrs.items():
            pre = pre.join(self._dim_side(name, attrs), self.dimensions[name].key, "inner")
        if where is not None:
            pre = pre.where(where)
        return pre.groupBy(*by).agg(*finals)
