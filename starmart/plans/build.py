"""Restartable, all-or-nothing builds of the star.

Builds of one input snapshot (the exact files) share a folder, in which every
attempt writes to a folder of its own, so jobs that start together never touch
each other's files.  A table counts as finished once Spark's output committer
has written its ``_SUCCESS`` marker; an attempt takes over what the furthest
earlier one has finished and never overwrites it.  When all tables exist, the
attempt is published by one entry with their locations.  Readers use the first
published attempt only, so they never combine a fact with another attempt's
dimensions.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans import voting
from starmart.runtime import ensure_checkpoint_dir, path_join, record, recorded, snapshot_id
from starmart.sources import schemas
from starmart.sources.tables import (RawTables, read_raw_tables, refresh_table, spread_growing,
                                     write_clustered)

# Bumped whenever the layout or the rules of a build change, so a new
# version never reuses tables written by an older one.
BUILD_FORMAT = "star-v4"

STAR_TABLES = ("dim_participant", "dim_time", "dim_viewer", "fact_vote", "vote_quarantine")

_STORED = ("dim_participant", "dim_time", "stage_viewer", "dim_viewer", "fact_vote", "vote_quarantine",
           "load_summary")


def is_committed(spark: SparkSession, location: str) -> bool:
    """Whether a table write at ``location`` finished (its ``_SUCCESS``
    marker exists).  Only lists the folder."""
    try:
        spark.read.format("text").load(path_join(location, "_SUCCESS"))
        return True
    except AnalysisException:
        return False


def star_snapshot(spark: SparkSession, raw: RawTables) -> str:
    return snapshot_id(spark, raw.locations, salt=BUILD_FORMAT)


def _build_dir(out_dir: str, snapshot: str) -> str:
    return path_join(out_dir, "builds", snapshot)


def published_build(spark: SparkSession, out_dir: str, snapshot: str) -> voting.StarTables | None:
    """The published build of ``snapshot``, or None when there is none."""
    found = recorded(spark, path_join(_build_dir(out_dir, snapshot), "published"))
    return voting.StarTables(found[0]["root"], found[0]) if found else None


def new_attempt(spark: SparkSession, out_dir: str, snapshot: str) -> voting.StarTables:
    """A folder for one more attempt at a build, with the finished tables of
    the earlier attempt that has most of them."""
    log = path_join(_build_dir(out_dir, snapshot), "attempts")
    finished = [{name: path for name in _STORED if is_committed(spark, path := path_join(attempt["root"], name))}
                for attempt in recorded(spark, log)]
    root = path_join(_build_dir(out_dir, snapshot), f"attempt-{uuid.uuid4().hex}")
    record(spark, log, {"root": root})
    return voting.StarTables(root, max(finished, key=len, default={}))


def table_counts(spark: SparkSession, tables: voting.StarTables) -> DataFrame:
    """(table_name, row_count) of the five published tables, in one job when
    collected; Parquet answers the counts from its footers."""
    sources = {"dim_viewer": "stage_viewer"}
    parts = [spark.read.parquet(tables.path(sources.get(name, name)))
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_star(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Rebuild the three dimensions, the fact and the quarantine from ``raw``.

    Returns (table_name, row_count) for the five published tables.  Running
    it again on the same input, or after a stop, leaves the same tables.
    """
    snapshot = star_snapshot(spark, raw)
    done = published_build(spark, out_dir, snapshot)
    if done is not None:
        return table_counts(spark, done)
    tables = new_attempt(spark, out_dir, snapshot)
    ensure_checkpoint_dir(spark, path_join(out_dir, "_checkpoints"))

    def todo(*names: str) -> bool:
        return not all(name in tables.taken_over for name in names)

    def dimension(name: str, build, schema: T.StructType):
        def step() -> None:
            if todo(name):
                refresh_table(build(raw), tables.path(name), schema=schema)
        return step

    # The three dimensions are independent: their jobs run concurrently.
    _concurrently([
        dimension("dim_participant", voting.dim_participant, schemas.DIM_PARTICIPANT),
        dimension("dim_time", voting.dim_time, schemas.DIM_TIME),
        dimension("stage_viewer", voting.stage_viewer, schemas.STAGE_VIEWER),
    ])
    if todo("dim_viewer"):
        refresh_table(voting.publish_viewer(tables.read(spark, "stage_viewer")),
                      tables.path("dim_viewer"), schema=schemas.DIM_VIEWER)
    if todo("fact_vote", "vote_quarantine", "load_summary"):
        classified = voting.store_classified(
            raw.ballots, tables.read(spark, "dim_participant"), tables.read(spark, "dim_time"),
            tables.read(spark, "stage_viewer"), path_join(tables.root, "classified"))
        _concurrently([
            lambda: write_fact(voting.facts_of(classified), tables.path("fact_vote")),
            lambda: refresh_table(voting.quarantine_of(classified), tables.path("vote_quarantine")),
            lambda: refresh_table(voting.load_summary(classified), tables.path("load_summary")),
        ])
    record(spark, path_join(_build_dir(out_dir, snapshot), "published"),
           {"root": tables.root, **{name: tables.path(name) for name in _STORED}})
    return table_counts(spark, tables)


def _concurrently(steps) -> None:
    """Run independent steps, each submitting its own Spark jobs, in threads;
    re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def write_fact(facts: DataFrame, location: str) -> None:
    """Store facts partitioned by edition_year, each folder holding few large
    files sorted by viewer and participant.

    Rows are range-partitioned on (edition, viewer, participant).  Key triples
    are unique in the fact, so no range can hold a hot group, whatever share
    of the votes one edition, viewer or act has.
    """
    write_clustered(facts.select(*voting.FACT_COLUMNS), location, partition_by=["edition_year"],
                    sort_by=["viewer_sk", "participant_sk"])


def ensure_star(spark: SparkSession, input_dir: str, out_dir: str) -> voting.StarTables:
    """The published build of the raw tables in ``input_dir``, built first
    when that input has not been built yet."""
    # Listing the input files names the snapshot; the tables are only spread
    # over the cores when a build has to run.
    raw = read_raw_tables(spark, input_dir, spread_small=False)
    snapshot = star_snapshot(spark, raw)
    found = published_build(spark, out_dir, snapshot)
    if found is None:
        build_star(spark, spread_growing(raw), out_dir)
        found = published_build(spark, out_dir, snapshot)
    return found
