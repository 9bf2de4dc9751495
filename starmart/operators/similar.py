"""Joining texts that are a few typing errors apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _segments(max_edits: int) -> str:
    """Parts (start from 0, length) of a text of ``n`` characters, one more than
    there may be errors, so that at least one part has none."""
    k = max_edits + 1
    return f"transform(sequence(0, {max_edits}), i -> struct(i, i * n div {k} AS start, (i + 1) * n div {k} - i * n div {k} AS size))"


def within_edits(left: DataFrame, right: DataFrame, max_edits: int = 2) -> DataFrame:
    """All pairs (left, right, edits) of the distinct texts in the only columns of
    ``left`` and ``right`` that at most ``max_edits`` single characters, to
    insert, delete or replace, turn into each other.  NULL is like nothing.

    Each right text is cut into one part more than there may be errors.  One part
    is then free of them, and lies in the left text where it was or up to
    ``max_edits`` characters beside it.  So only texts that share such a part are
    compared, and no pair is missed.
    """
    a, b = (side.toDF("text").where("text is not null").distinct().withColumn("n", F.length("text")) for side in (left, right))
    keys = "named_struct('n', n, 'i', part.i, 'part', substring(text, part.start + {shift} + 1, part.size))"
    of_right = b.select(F.col("text").alias("right"), F.expr(f"explode(transform({_segments(max_edits)}, part -> {keys.format(shift=0)}))").alias("key"))
    shifted = keys.format(shift="shift")
    # The other text may be shorter or longer by as many characters.
    of_left = (a.select("text", F.expr(f"explode(sequence(greatest(n - {max_edits}, 0), n + {max_edits}))").alias("n"))
               .select(F.col("text").alias("left"), F.expr(
                   f"explode(array_distinct(flatten(transform({_segments(max_edits)}, part -> "
                   f"transform(filter(sequence(-{max_edits}, {max_edits}), shift -> part.start + shift >= 0), shift -> {shifted})))))").alias("key")))
    pairs = of_left.join(of_right, "key").select("left", "right").distinct()
    return pairs.withColumn("edits", F.levenshtein("left", "right", max_edits)).where("edits >= 0")
