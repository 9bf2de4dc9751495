"""The small competition of ``fixture.py``, checked by hand: keys, prices,
row counts and every report."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators.star import Dimension, Star
from starmart.plans import reports, voting

import fixture


def build(spark, raw):
    participants = voting.dim_participant(raw)
    times = voting.dim_time(raw)
    viewers = voting.stage_viewer(raw)
    classified = voting.classify_resolved(
        voting.resolve_ballots(raw.ballots, participants, times, viewers))
    star = Star(voting.facts_of(classified), {
        "participant": Dimension(participants, "participant_sk"),
        "viewer": Dimension(viewers, "viewer_sk"),
        "time": Dimension(times, "time_sk"),
    })
    return star, classified


@pytest.fixture(scope="module")
def golden(spark):
    return build(spark, fixture.raw_tables(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_repeated_keys_need_no_shuffle_of_their_own(spark, capsys):
    raw, threshold = fixture.raw_tables(spark), "spark.sql.autoBroadcastJoinThreshold"
    lookups = voting.dim_participant(raw), voting.dim_time(raw), voting.stage_viewer(raw)
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        voting.classify_resolved(voting.resolve_ballots(raw.ballots, *lookups)).explain()
    finally:
        spark.conf.set(threshold, before)
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("participant_sk" in line for line in shuffles)


def test_row_counts_and_total(golden):
    star, _ = golden
    assert star.dimensions["participant"].df.count() == 3
    assert star.dimensions["time"].df.count() == 9
    assert star.dimensions["viewer"].df.count() == 5
    assert star.fact.count() == 16
    assert star.fact.agg(F.sum("cost")).first()[0] == Decimal("6.90")


def test_keys_and_prices(golden):
    _, classified = golden
    got = {r["ballot_id"]: (None if r["cost"] is None else str(r["cost"]),
                            (r["participant_sk"], r["viewer_sk"], r["time_sk"]))
           for r in classified.collect()}
    assert [got[1000 + i] for i in range(16)] == fixture.EXPECTED


def test_dimension_keys_follow_natural_order(golden):
    star, _ = golden
    assert rows(star.dimensions["participant"].df, "participant_sk", "participant_name") == [
        (1, "Aria"), (2, "Brio"), (3, "Coda")]
    assert rows(star.dimensions["viewer"].df, "viewer_sk", "viewer_id", "vote_category",
                "viewer_category") == [
        (1, 1, 1, "audience"), (2, 2, 1, "audience"), (3, 2, 2, "experts jury"),
        (4, 3, 1, "audience"), (5, 3, 3, None)]


def test_votes_by_demographic(golden):
    star, _ = golden
    got = {(r["edition_year"], r["viewer_age_group"], r["viewer_county"]): r["vote_count"]
           for r in reports.votes_by_demographic(star).collect()}
    dublin = {y: got[(y, "18-24", "Dublin")] for y, a, c in got if (a, c) == ("18-24", "Dublin")}
    cork = {y: got[(y, "25-34", "Cork")] for y, a, c in got if (a, c) == ("25-34", "Cork")}
    assert dublin == {2013: 2, 2015: 1, 2016: 1, 2019: 1, 2020: 2, 2021: 1, 2022: 1, 2023: 1}
    assert cork == {2013: 1, 2019: 2, 2022: 2}
    # Every non-NULL vote is counted exactly once.
    assert sum(got.values()) == 15


def test_home_county_votes(golden):
    star, _ = golden
    cols = ("participant_name", "participant_county", "vote_count")
    assert rows(reports.home_county_votes(star, 2022), *cols) == [
        ("Aria", "Dublin", 1), ("Brio", "Cork", 1)]
    assert rows(reports.home_county_votes(star, 2022, audience_only=True), *cols) == [
        ("Aria", "Dublin", 1)]


def test_income_by_county(golden):
    star, _ = golden
    got = {(r["edition_year"], r["viewer_county"], r["viewer_category"]): r["income"]
           for r in reports.income_by_county(star).collect()}
    assert got == {(2013, "Dublin", "audience"): Decimal("0.70"),
                   (2013, "Cork", "experts jury"): Decimal("0.00"),
                   (2019, "Cork", "audience"): Decimal("1.00"),
                   (2019, "Dublin", None): None}
    audience = {(r["edition_year"], r["viewer_county"]): r["income"]
                for r in reports.income_by_county(star, audience_only=True).collect()}
    assert audience == {(2013, "Dublin"): Decimal("0.70"), (2019, "Cork"): Decimal("1.00")}


def test_leaderboard_and_rollup(golden):
    star, _ = golden
    board = rows(reports.participant_leaderboard(star), "edition_year", "rank",
                 "participant_name", "vote_count")
    assert (2022, 1, "Aria", 2) in board and (2013, 1, "Aria", 2) in board
    rollup = {(r["level"], r["edition_year"], r["viewer_county"], r["viewer_category"]):
              (r["fact_count"], r["income"]) for r in reports.income_rollup(star).collect()}
    assert rollup[(0, None, None, None)] == (16, Decimal("6.90"))
    assert rollup[(1, 2019, None, None)] == (3, Decimal("1.00"))
    assert rollup[(3, 2019, "Dublin", None)] == (1, None)
