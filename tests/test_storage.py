"""What the jobs leave in storage: layouts, published columns and reruns."""

import glob
import os

from starmart.plans import build as star_build
from starmart.plans import jobs
from starmart.runtime import output_root

from compare import spark_rows
from sample_data import data

SAMPLE = data("odd")


def _local(path: str) -> str:
    return path.replace("file:", "")


def test_published_viewer_dimension_has_no_natural_key(spark):
    staged = jobs.build_dim_viewer(spark, SAMPLE)
    assert {"viewer_id", "vote_category"} <= set(staged.columns)
    run = os.path.dirname(os.path.dirname(staged.inputFiles()[0]))
    published = spark.read.parquet(run + "/dim_viewer")
    assert published.columns == ["viewer_sk", "viewer_age_group", "viewer_county",
                                 "viewer_category"]
    assert published.count() == staged.count()


def test_dimension_rerun_replaces_the_table(spark):
    first = sorted(spark_rows(jobs.build_dim_participant(spark, SAMPLE)), key=str)
    second = sorted(spark_rows(jobs.build_dim_participant(spark, SAMPLE)), key=str)
    assert first == second


def test_landed_feed_is_partitioned_by_edition(spark):
    landed = jobs.ingest_ballots(spark, SAMPLE)
    again = jobs.ingest_ballots(spark, SAMPLE)
    assert landed.count() == again.count()
    folders = glob.glob(os.path.join(_local(output_root(spark)), "feeds", "ingest_ballots", "*",
                                     "table", "edition_year=*"))
    assert len(folders) >= 10


def test_fact_is_stored_by_edition(spark):
    tables = star_build.ensure_star(spark, SAMPLE, output_root(spark))
    folders = os.listdir(_local(tables.path("fact_vote")))
    years = sorted(f for f in folders if f.startswith("edition_year="))
    assert years == [f"edition_year={y}" for y in range(2013, 2023)]
