"""Keeping a current-ballots table up to date from arrival batches."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.versions import VersionedTable
from starmart.plans.ballots import VERSION_ORDER
from starmart.sources import schemas


def current_ballots_table(spark: SparkSession, location: str) -> VersionedTable:
    return VersionedTable(spark, location, "ballot_id", VERSION_ORDER, schemas.BALLOTS)


def arrival_batches(ballots: DataFrame, period_days: int = 365) -> list[tuple[str, DataFrame]]:
    """Split the feed into arrival batches of ``period_days`` of received_at.

    A batch is named by its period and a checksum of its rows, so a period in
    which more rows have arrived is a new batch.  Only one row per period comes
    back to the client; each batch is a filter on received_at that reaches the
    Parquet scan.
    """
    period = period_days * 86400
    checksum = F.sum(F.xxhash64(*ballots.columns).cast("decimal(38,0)"))
    numbers = sorted((int(r[0]), f"{r[1]}-{r[2]}") for r in ballots.groupBy(
        F.floor(F.unix_seconds("received_at") / F.lit(period))).agg(F.count(F.lit(1)), checksum).collect())
    batches = []
    for n, content in numbers:
        lo = datetime.fromtimestamp(n * period, tz=timezone.utc)
        hi = datetime.fromtimestamp((n + 1) * period, tz=timezone.utc)
        rows = ballots.where((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
        batches.append((f"{lo:%Y%m%d}-{hi:%Y%m%d}-{content}", rows))
    return batches


def merge_arrivals(spark: SparkSession, ballots: DataFrame, location: str,
                   period_days: int = 365) -> DataFrame:
    """Merge every arrival batch not merged before into the current-ballots
    table at ``location`` and return the table."""
    table = current_ballots_table(spark, location)
    table.merge_all(arrival_batches(ballots, period_days))
    return table.current()
