"""Parallel extraction of a table from a relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, split_on: str,
              bounds: tuple[int, int], partitions: int,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the numeric column
    ``split_on`` between ``bounds`` (rows outside still arrive, in the first
    and last ranges).  Credentials come in ``properties`` from the caller."""
    lower, upper = bounds
    return spark.read.jdbc(url, table, column=split_on, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))
