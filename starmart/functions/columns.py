"""Column-level helpers.  Every function returns a built-in Spark Column
expression, so it stays inside whole-stage code generation."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(column: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Map codes to labels; a code outside ``mapping`` (or NULL) gives NULL."""
    c = _col(column)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return expr if expr is not None else F.lit(None)


@dataclass(frozen=True)
class Rule:
    """One pricing rule: ``value`` applies when every condition holds.

    ``equals``  maps a column to a single value it must equal,
    ``any_of``  maps a column to values it must be one of,
    ``between`` maps a column to an inclusive (low, high) range.
    A NULL column value never satisfies a condition.
    """

    value: Any
    equals: Mapping[str, Any] = field(default_factory=dict)
    any_of: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    between: Mapping[str, tuple[Any, Any]] = field(default_factory=dict)

    def condition(self, match: Mapping[str, Any] | None = None) -> Column:
        """The rule's predicate.  ``match`` may replace the equality test of a
        column with a function ``(column, literal) -> Column``."""
        match = match or {}
        parts = []
        for name, v in self.equals.items():
            test = match.get(name)
            parts.append(test(F.col(name), v) if test else F.col(name) == F.lit(v))
        for name, vs in self.any_of.items():
            test = match.get(name)
            if test:
                one = None
                for v in vs:
                    t = test(F.col(name), v)
                    one = t if one is None else (one | t)
                parts.append(one)
            else:
                parts.append(F.col(name).isin(list(vs)))
        for name, (lo, hi) in self.between.items():
            parts.append(F.col(name).between(F.lit(lo), F.lit(hi)))
        cond = F.lit(True)
        for p in parts:
            cond = cond & p
        return cond


def first_match(rules: Sequence[Rule], default: Any = None, *, data_type: str | None = None,
                match: Mapping[str, Any] | None = None) -> Column:
    """The value of the first rule whose condition is true, else ``default``.

    A condition that evaluates to NULL counts as false, exactly like an
    ``IF`` chain, so rows with NULL inputs fall through to later rules.
    """
    def lit(v: Any) -> Column:
        c = F.lit(v)
        return c.cast(data_type) if data_type else c

    expr = None
    for rule in rules:
        cond = F.coalesce(rule.condition(match), F.lit(False))
        expr = F.when(cond, lit(rule.value)) if expr is None else expr.when(cond, lit(rule.value))
    if expr is None:
        return lit(default)
    return expr.otherwise(lit(default))


def money(column: ColumnLike, scale: int = 2, precision: int = 18) -> Column:
    """Round half up to ``scale`` places as an exact decimal."""
    return F.round(_col(column), scale).cast(f"decimal({precision},{scale})")


def iso_date(column: ColumnLike) -> Column:
    """A date as zero-padded ``yyyy-MM-dd`` text."""
    return F.date_format(_col(column), "yyyy-MM-dd")


def as_json(fields: Sequence[ColumnLike]) -> Column:
    """A compact JSON object of ``fields`` that keeps NULL values as ``null``."""
    return F.to_json(F.struct(*[_col(f) for f in fields]), {"ignoreNullFields": "false"})


def char_length(column: ColumnLike) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(column))


# Comparison that ignores letter case, accents and trailing spaces, as a
# default database collation does.  Leading spaces still count.
LENIENT_COLLATION = "UNICODE_CI_AI_RTRIM"


def lenient_equals(column: ColumnLike, value: str) -> Column:
    """``column = value`` under :data:`LENIENT_COLLATION`."""
    return F.collate(_col(column), LENIENT_COLLATION) == F.collate(F.lit(value), LENIENT_COLLATION)


@cache
def _accents() -> tuple[str, str]:
    """Characters to replace and what replaces them: accented letters by their
    base letters, and combining marks (last) by nothing."""
    letters, marks = {}, []
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.category(char)[0] == "M":
            marks.append(char)
        elif unicodedata.decomposition(char):
            base = [c for c in unicodedata.normalize("NFD", char) if unicodedata.category(c)[0] != "M"]
            if len(base) == 1 and base[0] != char:
                letters[char] = base[0]
    return "".join([*letters, *marks]), "".join(letters.values())


def lenient_form(column: ColumnLike) -> Column:
    """A text without outer spaces, accents and upper case, so that texts which
    differ in nothing else become equal."""
    return F.translate(F.lower(F.trim(_col(column))), *_accents())


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole seconds from ``start`` to ``end``, fractions dropped (toward zero)."""
    return whole_seconds(micros_between(start, end))


def whole_seconds(micros: ColumnLike) -> Column:
    """A microsecond count as whole seconds, fractions dropped (toward zero)."""
    m = _col(micros)
    # ``%`` keeps the sign of the dividend, so this truncates toward zero.
    return ((m - (m % F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def utc_hour(column: ColumnLike) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(_col(column)) / F.lit(3600)), F.lit(24)).cast("int")
