"""Merging arrival batches and streaming the feed: results must not depend
on batch boundaries, order, replays or restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans import ballots as ballot_plans
from starmart.plans.corrections import current_ballots_table
from starmart.sources import schemas

from compare import spark_rows
from sample_data import data

SAMPLE = data("odd")


@pytest.fixture(scope="module")
def feed(spark):
    return spark.read.schema(schemas.BALLOTS).parquet(os.path.join(SAMPLE, "ballots.parquet"))


@pytest.fixture(scope="module")
def expected_current(feed):
    return sorted(spark_rows(ballot_plans.latest_ballot_versions(feed)), key=str)


def test_merge_in_any_order_equals_latest_versions(spark, feed, expected_current, tmp_path):
    days = F.floor(F.unix_seconds("received_at") / (86400 * 200))
    feed = feed.withColumn("_b", days)
    keys = sorted(r[0] for r in feed.select("_b").distinct().collect())
    table = current_ballots_table(spark, str(tmp_path / "current"))
    for k in reversed(keys):
        assert table.merge(str(k), feed.where(F.col("_b") == k).drop("_b"))
    assert not table.merge(str(keys[0]), feed.where(F.col("_b") == keys[0]).drop("_b"))
    assert sorted(spark_rows(table.current()), key=str) == expected_current


def test_a_merge_stores_no_more_than_its_batch(spark, feed, tmp_path):
    table = current_ballots_table(spark, str(tmp_path / "current"))
    one = feed.orderBy("ballot_id").limit(1)
    table.merge("all", feed)
    table.merge("one", one)
    assert spark.read.parquet(str(tmp_path / "current" / "v=00000002")).count() == 1
    assert table.current().count() == feed.select("ballot_id").distinct().count()


def arrival_files(feed, folder, parts=4):
    """Split the feed into ``parts`` files in arrival order, each file named
    so that it sorts after the previous one."""
    rank = F.ntile(parts).over(Window.orderBy("received_at", "ballot_id"))
    staged = feed.withColumn("_part", rank)
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"arrival-{i:03d}")
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed_in_steps(spark, feed, tmp_path, run, parts=4):
    """Deliver the arrival files one at a time into a landing folder, running
    the stream after each delivery (each run a restart from its checkpoint)."""
    staged = arrival_files(feed, str(tmp_path / "staged"), parts)
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), landing / f"ballots-{i:03d}.parquet")
        run(str(landing))
