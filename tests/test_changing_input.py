"""Jobs that start together, replaced input, and tables of several files."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans.corrections import merge_arrivals

from compare import spark_rows
from sample_data import data


@pytest.fixture
def inputs(tmp_path):
    """An own copy of the smallest sample, so nothing of it is built yet."""
    return shutil.copytree(data("sf0.001"), tmp_path / "raw", ignore=lambda _, names: [
        n for n in names if n.split(".")[0] in ("documents", "embeddings", "pages", "lineitem", "orders", "events")])


def rows(df):
    return sorted(spark_rows(df), key=str)


def test_jobs_that_start_together_agree(spark, inputs):
    queries = [jobs.report_votes_by_demographic, jobs.report_home_county_votes, jobs.load_fact_vote_quarantine,
               jobs.report_votes_by_demographic]
    with ThreadPoolExecutor(len(queries)) as pool:
        found = list(pool.map(lambda q: rows(q(spark, str(inputs))), queries))
    assert found == [rows(q(spark, str(inputs))) for q in queries] and all(found)


def test_replaced_ballots_are_read_again(spark, inputs):
    before = jobs.load_fact_vote_quarantine(spark, str(inputs)).count()
    fewer = inputs.parent / "fewer"
    spark.read.parquet(data("sf0.001") + "/ballots.parquet").limit(100).coalesce(1).write.parquet(str(fewer))
    (inputs / "ballots.parquet").chmod(0o644)
    shutil.copyfile(next(fewer.glob("part-*")), inputs / "ballots.parquet")
    assert 0 < jobs.load_fact_vote_quarantine(spark, str(inputs)).count() <= 100 < before


def test_feed_of_several_files(spark, inputs):
    whole = {job: rows(job(spark, str(inputs))) for job in (jobs.ingest_ballots, jobs.stream_current_ballots)}
    split = inputs.parent / "split"
    split.mkdir()
    spark.read.parquet(str(inputs / "ballots.parquet")).repartition(3).write.parquet(str(split / "ballots.parquet"))
    for job, expected in whole.items():
        assert rows(job(spark, str(split))) == expected


def test_late_arrivals_of_a_merged_period(spark, tmp_path):
    ballots = spark.read.parquet(data("sf0.001") + "/ballots.parquet")
    merge_arrivals(spark, ballots.where(F.col("ballot_id") % 3 > 0), str(tmp_path / "current"))
    merged = merge_arrivals(spark, ballots, str(tmp_path / "current"))
    assert rows(merged) == rows(merge_arrivals(spark, ballots, str(tmp_path / "other")))
