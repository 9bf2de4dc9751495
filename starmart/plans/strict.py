"""The strict fact load: every check runs before anything is written."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.plans import voting
from starmart.plans.build import write_fact
from starmart.runtime import path_join
from starmart.sources import schemas
from starmart.sources.tables import RawTables, refresh_table

_CHECKS = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("flagged_rows", T.LongType()),
])


class LoadRejected(RuntimeError):
    """The strict load found rows that break a check; nothing was written."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        flagged = ", ".join(f"{k}={v}" for k, v in counts.items() if v)
        super().__init__(f"fact load rejected: {flagged}")


@dataclass
class StrictLoadResult:
    checks: DataFrame
    counts: dict[str, int]
    written: bool


def strict_fact_load(spark: SparkSession, raw: RawTables, out_dir: str, *,
                     raise_on_failure: bool = True,
                     dimensions: tuple[DataFrame, DataFrame, DataFrame] | None = None
                     ) -> StrictLoadResult:
    """Build the dimensions, resolve and price every ballot, and count each
    check's flagged rows.  Only when every count is zero are the three
    dimensions and the fact written under ``out_dir``; otherwise nothing is
    written and :class:`LoadRejected` carries the counts (or the result says
    ``written=False`` when ``raise_on_failure`` is off).

    ``dimensions`` may pass (participants, times, staged viewers) already
    built from the same input, for example by a published star build; they
    are then only read.
    """
    if dimensions is None:
        # Numbering the three dimensions runs their independent jobs concurrently.
        with ThreadPoolExecutor(max_workers=3) as pool:
            futures = [pool.submit(fn, raw) for fn in
                       (voting.dim_participant, voting.dim_time, voting.stage_viewer)]
            dimensions = tuple(f.result() for f in futures)
    participants, times, viewers = dimensions
    # Evaluated for the counts, and again only for a load without failures.
    classified = voting.classify_resolved(voting.resolve_ballots(raw.ballots, participants, times, viewers))
    # Seven numbers: the only rows brought back to the client.
    counts = {r["check_name"]: int(r["flagged_rows"])
              for r in voting.check_counts(classified).collect()}
    ordered = [(name, counts[name]) for name in voting.CHECKS]
    checks = spark.createDataFrame(ordered, _CHECKS)
    if any(v for _, v in ordered):
        if raise_on_failure:
            raise LoadRejected(dict(ordered))
        return StrictLoadResult(checks, dict(ordered), written=False)
    refresh_table(participants, path_join(out_dir, "dim_participant"),
                  schema=schemas.DIM_PARTICIPANT)
    refresh_table(times, path_join(out_dir, "dim_time"), schema=schemas.DIM_TIME)
    refresh_table(voting.publish_viewer(viewers), path_join(out_dir, "dim_viewer"),
                  schema=schemas.DIM_VIEWER)
    write_fact(voting.facts_of(classified), path_join(out_dir, "fact_vote"))
    return StrictLoadResult(checks, dict(ordered), written=True)
