"""One change each to the small competition, and how the load reacts."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import ballots as ballot_plans
from starmart.plans import voting
from starmart.plans.strict import LoadRejected, strict_fact_load

import fixture
from test_golden import build


def checks(spark, raw):
    _, classified = build(spark, raw)
    return {r["check_name"]: r["flagged_rows"] for r in voting.check_counts(classified).collect()}


def flagged(counts):
    return {k: v for k, v in counts.items() if v}


def test_clean_fixture_passes_every_check(spark):
    assert flagged(checks(spark, fixture.raw_tables(spark))) == {}


def test_repeated_vote_breaks_the_key(spark):
    first = fixture.VOTES[0]
    votes = fixture.VOTES + [first[:5] + ("TV",) + first[6:]]
    assert flagged(checks(spark, fixture.raw_tables(spark, votes=votes))) == {"repeated_key": 2}


def test_unknown_participant_is_unresolved(spark):
    votes = fixture.VOTES + [(1, 2021, "2021-05-01", "Nobody", 1, "TV", 3)]
    assert flagged(checks(spark, fixture.raw_tables(spark, votes=votes))) == {
        "unresolved_participant": 1}


def test_viewer_with_unknown_county_drops_out(spark):
    audience = [(1, 1, 99, None)] + fixture.AUDIENCE[1:]
    counts = checks(spark, fixture.raw_tables(spark, audience=audience))
    assert flagged(counts) == {"unresolved_viewer": 6}


def test_second_registration_of_a_voted_name_is_ambiguous(spark):
    performers = fixture.PERFORMERS + [("Aria", 3, "pop", 2015)]
    counts = checks(spark, fixture.raw_tables(spark, performers=performers))
    assert flagged(counts) == {"ambiguous_participant": 11}


def test_second_registration_of_an_unvoted_name_is_fine(spark):
    performers = fixture.PERFORMERS + [("Coda", 1, "folk", 2015)]
    raw = fixture.raw_tables(spark, performers=performers)
    assert flagged(checks(spark, raw)) == {}
    assert voting.dim_participant(raw).count() == 4


def test_date_in_two_editions_is_ambiguous(spark):
    votes = fixture.VOTES + [(4, 2015, "2013-05-01", "Coda", 1, "TV", 3)]
    counts = checks(spark, fixture.raw_tables(spark, votes=votes))
    # The three 2013 votes and the new one share the date; viewer 4 also
    # votes for the first time, so it resolves.
    assert flagged(counts) == {"ambiguous_time": 4}


def test_unlabelled_category_is_still_charged(spark):
    votes = fixture.VOTES + [(1, 2021, "2021-05-02", "Brio", 3, "TV", 2)]
    star, classified = build(spark, fixture.raw_tables(spark, votes=votes))
    row = classified.where(F.col("vote_date") == "2021-05-02").first()
    assert row["outcome"] == "loaded" and row["cost"] == Decimal("1.00")
    viewer = star.dimensions["viewer"].df.where(
        (F.col("viewer_id") == 1) & (F.col("vote_category") == 3)).first()
    assert viewer["viewer_category"] is None


def test_mode_case_matters_unless_lenient(spark):
    first = fixture.VOTES[0]
    votes = [first[:5] + ("facebook",) + first[6:]] + fixture.VOTES[1:]
    raw = fixture.raw_tables(spark, votes=votes)
    strict = ballot_plans.price_ballots(raw.ballots).where(F.col("ballot_id") == 1000).first()
    lenient = ballot_plans.price_ballots(raw.ballots, lenient_modes=True).where(
        F.col("ballot_id") == 1000).first()
    assert strict["cost"] is None and lenient["cost"] == Decimal("0.20")


def test_lenient_modes_ignore_accents_and_trailing_spaces_only(spark):
    modes = ["TV ", "Ínstagram", " TV", "Post", "SMS Premium Line", None]
    votes = [(1, 2016, "2016-05-01", "Aria", 1, m, 1) for m in modes]
    raw = fixture.raw_tables(spark, votes=votes)
    got = {r["vote_mode"]: r["cost"] for r in
           ballot_plans.price_ballots(raw.ballots, lenient_modes=True).collect()}
    assert got == {"TV ": Decimal("1.00"), "Ínstagram": Decimal("0.50"), " TV": None,
                   "Post": None, "SMS Premium Line": None, None: None}


def test_overlong_mode_fails_the_width_check(spark):
    votes = fixture.VOTES + [(1, 2021, "2021-05-03", "Aria", 1, "Carrier Pgn", 3)]
    assert flagged(checks(spark, fixture.raw_tables(spark, votes=votes))) == {"too_long": 1}


def test_strict_load_writes_nothing_when_a_check_fails(spark, tmp_path):
    votes = fixture.VOTES + [(1, 2021, "2021-05-01", "Nobody", 1, "TV", 3)]
    with pytest.raises(LoadRejected) as failure:
        strict_fact_load(spark, fixture.raw_tables(spark, votes=votes), str(tmp_path / "out"))
    assert failure.value.counts["unresolved_participant"] == 1
    assert not (tmp_path / "out").exists()


def test_strict_load_writes_a_clean_load(spark, tmp_path):
    result = strict_fact_load(spark, fixture.raw_tables(spark), str(tmp_path / "out"))
    assert result.written
    assert spark.read.parquet(str(tmp_path / "out" / "fact_vote")).count() == 16
