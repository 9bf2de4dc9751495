"""Extending the stored star with arriving ballots instead of rebuilding it.

Whether a ballot loads depends on other ballots in two ways only: they can add
members to the time dimension on its vote date, and they can share its key
triple, which includes the date.  So a batch can change the outcome of earlier
ballots on its own vote dates and of no others.  Those dates are judged again
with the batch added, and everything else stays as it was stored.

Classified ballots lie in one folder for each vote date.  A batch writes new
folders for its dates and new parts of the dimensions, whose members take the
next free keys.  Then one log entry makes all of them current at once; a batch
that stopped before it leaves no trace for readers and is simply applied again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.keys import add_surrogate_key
from starmart.plans import voting
from starmart.plans.corrections import arrival_batches
from starmart.runtime import path_join
from starmart.sources import schemas
from starmart.sources.tables import RawTables, refresh_table

_LOG = "batch int, name string, part string, location string, rows long"
_DAY = "vote_day"
# Ballots without a vote date; they resolve to no time member.
_NO_DAY = "none"

CLASSIFIED = T.StructType([
    *schemas.BALLOTS.fields, *[T.StructField(key, T.LongType()) for key in voting.KEY_TRIPLE],
    T.StructField("member_year", T.IntegerType()), T.StructField("cost", T.DecimalType(4, 2)),
    T.StructField("outcome", T.StringType())])
_DIMENSIONS = {"dim_participant": (schemas.DIM_PARTICIPANT, "participant_sk", ["participant_name", "participant_county"]),
               "dim_time": (schemas.DIM_TIME, "time_sk", ["edition_year", "vote_date"]),
               "stage_viewer": (schemas.STAGE_VIEWER, "viewer_sk", ["viewer_id", "vote_category"])}


@dataclass(frozen=True)
class ArrivalStar:
    """One published state of the star at ``root``: the names of the batches in
    it, and for each part of a table where it lies and how many rows it has."""

    spark: SparkSession
    batches: tuple[str, ...]
    parts: dict[str, tuple[str, int]]

    def _read(self, schema: T.StructType, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        found = [location for part, (location, _) in self.parts.items()
                 if part.startswith(f"{table}/") and (parts is None or part.split("/")[1] in parts)]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def dimension(self, name: str) -> DataFrame:
        return self._read(_DIMENSIONS[name][0], name)

    def members(self, name: str) -> int:
        return sum(rows for part, (_, rows) in self.parts.items() if part.startswith(f"{name}/"))

    def classified(self, days: Sequence[str] | None = None) -> DataFrame:
        """All ballots, or those of the given vote days, with their outcomes."""
        return self._read(CLASSIFIED, "ballots", days)

    def facts(self) -> DataFrame:
        return voting.facts_of(self.classified())

    def quarantine(self) -> DataFrame:
        return voting.quarantine_of(self.classified())


def read_star(spark: SparkSession, root: str) -> ArrivalStar:
    """The state that the last complete log entry left; empty without any."""
    try:
        log = spark.read.schema(_LOG).parquet(path_join(root, "log", "*"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return ArrivalStar(spark, (), {})
    # One row for each part: vote dates and batches, never ballots.
    current = log.groupBy("part").agg(F.max(F.struct("batch", "name", "location", "rows")).alias("last")).select("part", "last.*").collect()
    names = [row["name"] for row in sorted(current, key=lambda row: row["batch"]) if row["part"].startswith("batch/")]
    return ArrivalStar(spark, tuple(names), {row["part"]: (row["location"], row["rows"]) for row in current if row["location"]})


def apply_batch(spark: SparkSession, raw: RawTables, root: str, name: str, star: ArrivalStar | None = None) -> ArrivalStar:
    """Extend the star at ``root`` with the batch ``raw.ballots``; the other raw
    tables are those of every batch.  A batch whose ``name`` was applied before
    changes nothing.  ``star`` is the current state, read where not given.  The
    session needs a checkpoint directory."""
    star = star or read_star(spark, root)
    if name in star.batches:
        return star
    number = len(star.batches) + 1
    folder = path_join(root, f"batch-{number:06d}-{uuid.uuid4().hex[:8]}")

    def extend(table: str, rows: DataFrame) -> tuple[str, int]:
        """Store the ``rows`` that are no members yet, with the next keys."""
        (schema, key, natural), known, at = _DIMENSIONS[table], star.members(table), path_join(folder, table)
        if known:
            old = star.dimension(table).select(*[F.col(column).alias(f"_{column}") for column in natural])
            rows = rows.join(old, [F.col(column).eqNullSafe(F.col(f"_{column}")) for column in natural], "left_anti")
        refresh_table(add_surrogate_key(rows, key, natural, start=known + 1), at, schema=schema)
        return at, spark.read.parquet(at).count()

    new = {"dim_time": voting.time_members, "stage_viewer": voting.viewer_members}
    if not star.members("dim_participant"):
        new["dim_participant"] = voting.participant_rows
    # The dimensions and the list of dates do not depend on each other.
    with ThreadPoolExecutor(len(new) + 1) as pool:
        dates = pool.submit(lambda: raw.ballots.select("vote_date").distinct().collect())
        stored = {table: pool.submit(extend, table, rows(raw)) for table, rows in new.items()}
        days = [_NO_DAY if row[0] is None else row[0].isoformat() for row in dates.result()]
        written = {f"{table}/{number}": part.result() for table, part in stored.items()}
    grown = replace(star, batches=(*star.batches, name), parts=star.parts | written)

    ballots = star.classified(days).select(*voting.BALLOT_COLUMNS).unionByName(raw.ballots.select(*voting.BALLOT_COLUMNS))
    day = F.coalesce(F.col("vote_date").cast("string"), F.lit(_NO_DAY))
    voting.store_classified(ballots, *map(grown.dimension, _DIMENSIONS), path_join(folder, "classified"),
                            partition_by=[_DAY], also={_DAY: day})
    written |= {f"ballots/{day}": (path_join(folder, "classified", "ballots", f"{_DAY}={day}"), 0) for day in days}

    entries = [(number, name, f"batch/{number}", None, 0), *[(number, name, part, *found) for part, found in written.items()]]
    # An entry that a stopped load began is replaced.  It has a single file, so
    # readers see all of it or nothing.
    spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("overwrite").parquet(path_join(root, "log", f"entry-{number:06d}"))
    return replace(grown, parts=grown.parts | written)


def load_arrivals(spark: SparkSession, raw: RawTables, root: str, period_days: int = 1461) -> ArrivalStar:
    """Apply every period of arrival that is not in the star at ``root`` yet.

    A period must be complete when it is loaded.  If an applied one has changed
    or gone since, because input files were replaced, its ballots cannot be told
    from others any more; all periods are then loaded afresh beside the old
    state, with new keys.
    """
    batches = arrival_batches(raw.ballots, period_days)
    names = [name for name, _ in batches]
    generation = 0
    while (star := read_star(spark, at := path_join(root, f"generation-{generation}"))).batches != tuple(names[:len(star.batches)]):
        generation += 1
    for name, ballots in batches[len(star.batches):]:
        star = apply_batch(spark, replace(raw, ballots=ballots), at, name, star)
    return star


def arrived_facts(star: ArrivalStar) -> DataFrame:
    """The facts with their keys and the values by which their ballots found
    the dimension members."""
    return star.classified().where(F.col("outcome") == voting.LOADED).select(
        *voting.KEY_TRIPLE, "participant_name", "viewer_id", "vote_category", "vote_date",
        F.col("member_year").alias("edition_year"), "vote", "cost", "vote_mode")
