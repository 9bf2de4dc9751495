"""The stored star: reruns and restarts leave the same tables, laws between
the tables hold, and the plans have the intended shape."""

import re

import pytest
from pyspark.sql import functions as F

from starmart.plans import build as star_build
from starmart.plans import jobs, reports, voting
from starmart.sources.tables import read_raw_tables

from compare import spark_rows
from sample_data import data

SAMPLE = data("odd")


def table_rows(spark, tables, name):
    return sorted(spark_rows(spark.read.parquet(tables.path(name))), key=str)


def test_restart_after_a_stop_gives_the_same_tables(spark, tmp_path, monkeypatch):
    raw = read_raw_tables(spark, SAMPLE)
    full_dir, broken_dir = str(tmp_path / "full"), str(tmp_path / "broken")
    counts = sorted(star_build.build_star(spark, raw, full_dir).collect())

    def stop(*args, **kwargs):
        raise KeyboardInterrupt("stopped")
    monkeypatch.setattr(star_build, "write_fact", stop)
    with pytest.raises(KeyboardInterrupt):
        star_build.build_star(spark, raw, broken_dir)
    snapshot = star_build.star_snapshot(spark, raw)
    assert star_build.published_build(spark, broken_dir, snapshot) is None
    monkeypatch.undo()
    assert sorted(star_build.build_star(spark, raw, broken_dir).collect()) == counts
    assert sorted(star_build.build_star(spark, raw, broken_dir).collect()) == counts
    full = star_build.published_build(spark, full_dir, snapshot)
    resumed = star_build.published_build(spark, broken_dir, snapshot)
    for name in (*star_build.STAR_TABLES, "stage_viewer"):
        assert table_rows(spark, full, name) == table_rows(spark, resumed, name)


def test_star_laws(spark):
    raw = read_raw_tables(spark, SAMPLE)
    counts = dict(jobs.build_star(spark, SAMPLE).collect())
    assert counts["fact_vote"] + counts["vote_quarantine"] == raw.ballots.count()
    tables = star_build.ensure_star(spark, SAMPLE, jobs.output_root(spark))
    star = tables.star(spark)
    for name, dim in star.dimensions.items():
        keys = [r[0] for r in dim.df.select(dim.key).collect()]
        assert sorted(keys) == list(range(1, len(keys) + 1)), name
        assert star.fact.join(dim.df, dim.key, "left_anti").count() == 0, name
    assert star.fact.groupBy("participant_sk", "viewer_sk", "time_sk").count() \
        .where(F.col("count") > 1).count() == 0
    r1 = reports.votes_by_demographic(star).agg(F.sum("vote_count")).first()[0]
    assert r1 == star.fact.where(F.col("vote").isNotNull()).count()


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_plans_have_no_python_and_no_cartesian_product(spark, capsys):
    tables = star_build.ensure_star(spark, SAMPLE, jobs.output_root(spark))
    star = tables.star(spark)
    for df in (reports.votes_by_demographic(star), reports.home_county_votes(star),
               reports.income_by_county(star), reports.participant_vote_stats(star)):
        plan = plan_of(df, capsys)
        assert "Python" not in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan


def test_participant_stats_hold_each_fact_once(spark, capsys):
    star = star_build.ensure_star(spark, SAMPLE, jobs.output_root(spark)).star(spark)
    assert "Expand" not in plan_of(reports.participant_vote_stats(star), capsys)


def test_edition_filters_prune_fact_partitions(spark, capsys):
    tables = star_build.ensure_star(spark, SAMPLE, jobs.output_root(spark))
    star = tables.star(spark)
    r2 = plan_of(reports.home_county_votes(star, 2022), capsys)
    assert "(edition_year#" in r2.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "= 2022)" in r2.split("PartitionFilters: [", 1)[1].split("\n", 1)[0]
    r3 = plan_of(reports.income_by_county(star), capsys)
    assert "edition_year#" in r3.split("PartitionFilters: [", 1)[1].split("\n", 1)[0]
    # The fact is aggregated per key before any join: formatted plans number
    # their nodes from the leaves up.
    nodes = re.findall(r"^\((\d+)\) (\w+)", r2, flags=re.M)
    first_agg = min(int(n) for n, op in nodes if op == "HashAggregate")
    first_join = min(int(n) for n, op in nodes if op.endswith("Join"))
    assert first_agg < first_join


def test_rewrite_keeps_rows_and_clusters_them(spark):
    rewritten = jobs.rewrite_fact_clustered(spark, SAMPLE)
    facts = jobs.load_fact_vote_quarantine(spark, SAMPLE)
    assert sorted(spark_rows(rewritten), key=str) == sorted(spark_rows(facts), key=str)
    assert all("/edition_year=" in path for path in rewritten.inputFiles())


def test_clustered_files_are_sorted_by_viewer_then_participant(spark):
    import pyarrow.parquet as pq

    files = [path.replace("file://", "") for path in jobs.rewrite_fact_clustered(spark, SAMPLE).inputFiles()]
    assert files
    for path in files:
        t = pq.read_table(path, columns=["viewer_sk", "participant_sk"])
        keys = list(zip(t.column("viewer_sk").to_pylist(), t.column("participant_sk").to_pylist()))
        assert keys == sorted(keys), path
