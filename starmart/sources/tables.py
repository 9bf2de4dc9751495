"""Table readers and writers.

Readers apply a declared schema instead of trusting whatever the files carry:
a missing column or a column of another type is an error, raised before any
job runs.  Writers always replace a table as a whole (``overwrite``), so a
rerun on the same input leaves the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.runtime import path_join, spread
from starmart.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the declared schema."""


def _describe(field: T.StructField) -> str:
    return f"{field.name} {field.dataType.simpleString()}"


def check_schema(actual: T.StructType, declared: T.StructType, *, exact: bool = False,
                 where: str = "") -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` provides ``declared``.

    Column types must match exactly; nullability is not compared.  With
    ``exact`` the file may not carry any other column either.
    """
    have = {f.name: f for f in actual.fields}
    problems = []
    for f in declared.fields:
        got = have.get(f.name)
        if got is None:
            problems.append(f"missing {_describe(f)}")
        elif got.dataType != f.dataType:
            problems.append(f"{f.name} is {got.dataType.simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if exact:
        extra = sorted(set(have) - {f.name for f in declared.fields})
        problems += [f"unexpected column {name}" for name in extra]
    if problems:
        raise SchemaMismatch(f"{where or 'table'}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, columns: Sequence[str] | None = None,
               schema: T.StructType | None = None, *, exact: bool = False,
               fmt: str = "parquet") -> DataFrame:
    """Read a table, whole or by column list.

    With ``schema`` the stored schema is checked first (a footer read, no
    scan) and the declared columns are selected in declared order, so column
    pruning reaches the scan.
    """
    df = spark.read.format(fmt).load(location)
    if schema is not None:
        check_schema(df.schema, schema, exact=exact, where=location)
        df = df.select(*[F.col(f.name) for f in schema.fields])
    if columns is not None:
        df = df.select(*columns)
    return df


@dataclass(frozen=True)
class RawTables:
    """The raw operational tables of the voting competition."""

    counties: DataFrame
    age_bands: DataFrame
    editions: DataFrame
    performers: DataFrame
    audience: DataFrame
    ballots: DataFrame
    # Where the tables are stored; none for tables made in the session.
    locations: tuple[str, ...] = ()


def raw_location(input_dir: str, name: str) -> str:
    return path_join(input_dir, f"{name}.parquet")


# Raw tables that grow with the feed; the others are small reference tables.
GROWING = ("ballots", "audience", "doc_store")


def read_raw(spark: SparkSession, input_dir: str, name: str, *, spread_small: bool = True
             ) -> DataFrame:
    """Read one raw table ``<input_dir>/<name>.parquet`` with its declared
    schema.  A growing table stored in fewer files than the session has
    cores is spread over all of them (see :func:`starmart.runtime.spread`)
    unless ``spread_small`` is off (for reads that only list the files)."""
    df = read_table(spark, raw_location(input_dir, name), schema=schemas.RAW_TABLES[name])
    return spread(df) if spread_small and name in GROWING else df


def read_raw_tables(spark: SparkSession, input_dir: str, *, spread_small: bool = True
                    ) -> RawTables:
    """Read the six warehouse inputs with their declared schemas."""
    names = ("counties", "age_bands", "editions", "performers", "audience", "ballots")
    return RawTables(**{name: read_raw(spark, input_dir, name, spread_small=spread_small) for name in names},
                     locations=tuple(raw_location(input_dir, name) for name in names))


def spread_growing(raw: RawTables) -> RawTables:
    """``raw`` with its growing tables spread as :func:`read_raw` does."""
    return replace(raw, audience=spread(raw.audience), ballots=spread(raw.ballots))


def refresh_table(df: DataFrame, location: str, partition_by: Sequence[str] = (),
                  schema: T.StructType | None = None) -> None:
    """Replace the table at ``location`` with ``df``, typed by ``schema``.

    Rerunning with the same input leaves the same table.  With
    ``schema`` the columns are cast and ordered to it first.
    """
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def write_clustered(df: DataFrame, location: str, partition_by: Sequence[str] = (),
                    sort_by: Sequence[str] = (), files_per_partition: int | None = None) -> None:
    """Lay a table out by its filter and group columns.

    ``partition_by`` gives one folder per value, so a filter on it reads only
    that folder.  ``sort_by`` orders rows inside every file, which keeps the
    Parquet min/max statistics tight enough to skip row groups.  Rows are
    range-partitioned on (partition_by + sort_by) first, so each folder gets
    few, large, internally sorted files.
    """
    keys = [*partition_by, *sort_by]
    if keys:
        if files_per_partition is None:
            df = df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])
        else:
            df = df.repartitionByRange(files_per_partition,
                                       *[F.col(k).asc_nulls_first() for k in keys])
        df = df.sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
