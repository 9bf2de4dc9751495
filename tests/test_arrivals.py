"""A star that grows by batches has the facts of one built at once."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmart.plans import arrivals, voting
from starmart.plans.oracles import over_star
from starmart.sources.tables import read_raw_tables

from compare import duck, duck_rows, spark_rows
from fixture import ballot_rows, raw_tables
from sample_data import data

SAMPLE = data("odd")
FACTS = """SELECT participant_name, viewer_id, vote_category, vote_date, edition_year, vote, cost, vote_mode FROM star"""
REJECTED = """SELECT ballot_id, viewer_id, vote_date, outcome FROM classified WHERE outcome <> 'loaded'"""


def ordered(rows):
    return sorted(rows, key=str)


def check_keys(star):
    for name, (_, key, _) in arrivals._DIMENSIONS.items():
        keys = sorted(row[0] for row in star.dimension(name).select(key).collect())
        assert keys == list(range(1, len(keys) + 1)) and star.members(name) == len(keys), name


@pytest.fixture(scope="module")
def whole():
    con = duck(SAMPLE)
    return ordered(duck_rows(con, over_star(FACTS))), ordered(duck_rows(con, over_star(REJECTED)))


# All at once, four years of arrival at a time, and rows dealt out in any order.
@pytest.mark.parametrize("division", [36_500, 1461, "mixed"])
def test_any_batches_give_the_same_star(spark, tmp_path, whole, division):
    raw, root = read_raw_tables(spark, SAMPLE), str(tmp_path / "star")
    if division == "mixed":
        for number in (2, 0, 1):
            star = arrivals.apply_batch(spark, replace(raw, ballots=raw.ballots.where(F.abs(F.hash("ballot_id", "vote")) % 3 == number)),
                                        root, f"share {number}")
    else:
        star = arrivals.load_arrivals(spark, raw, root, division)
    facts = arrivals.arrived_facts(star)
    assert ordered(spark_rows(facts.drop(*voting.KEY_TRIPLE))) == whole[0]
    assert ordered(spark_rows(star.quarantine().select("ballot_id", "viewer_id", "vote_date", "reason"))) == whole[1]
    assert facts.select(*voting.KEY_TRIPLE).distinct().count() == len(whole[0])
    check_keys(star)


def batches(spark, *groups):
    rows = ballot_rows()
    return [raw_tables(spark, ballots=[rows[i] if isinstance(i, int) else i for i in group]) for group in groups]


def outcomes(star):
    return {row.ballot_id: row.outcome for row in star.classified().collect()}


def test_later_ballots_change_earlier_outcomes(spark, tmp_path):
    first, second, third = ballot_rows()[:3]
    day = first[3]
    # Made up: the first vote sent again under its own id, and the second one
    # dated to an edition that has no other vote on that day.
    again, other_year = (9000, *first[1:]), (9001, second[1], 2014, *second[3:])
    star, root = None, str(tmp_path / "star")
    found = []
    for number, raw in enumerate(batches(spark, [first], [third], [again], [other_year])):
        star = arrivals.apply_batch(spark, raw, root, str(number))
        found.append(outcomes(star))
    assert found[1] == {first[0]: "loaded", third[0]: "loaded"}
    assert found[2] == {first[0]: "repeated_key", third[0]: "loaded", 9000: "repeated_key"}
    assert set(found[3].values()) == {"ambiguous_time"} and len(found[3]) == 4
    assert star.dimension("dim_time").where(F.col("vote_date") == day).count() == 2
    check_keys(star)


def test_keys_stay_and_batches_apply_once(spark, tmp_path, monkeypatch):
    root, keys = str(tmp_path / "star"), {}
    raws = batches(spark, range(0, 6), range(6, 11), range(11, 16))
    for number, raw in enumerate(raws):
        if number == 1:
            # A load that stops before its log entry changes nothing for readers.
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(voting, "store_classified", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
                arrivals.apply_batch(spark, raw, root, "1")
            assert arrivals.read_star(spark, root).batches == ("0",)
        star = arrivals.apply_batch(spark, raw, root, str(number))
        now = {(row.viewer_id, row.vote_category): row.viewer_sk for row in star.dimension("stage_viewer").collect()}
        assert now.items() >= keys.items()
        keys = now
    before = ordered(spark_rows(star.classified()))
    assert ordered(spark_rows(arrivals.apply_batch(spark, raws[1], root, "1").classified())) == before
    assert len(before) == 16 and star.facts().count() == 16


def test_replaced_input_is_loaded_afresh(spark, tmp_path):
    root, rows = str(tmp_path / "stars"), ballot_rows()
    load = lambda ballots: arrivals.load_arrivals(spark, raw_tables(spark, ballots=ballots), root)
    assert len(outcomes(load(rows[:8]))) == 8
    assert len(outcomes(load(rows))) == 16
    changed = [(*row[:7], 5, *row[8:]) for row in rows[:12]]
    assert {row.vote for row in load(changed).classified().collect()} == {5}
    assert load(changed[:0]).classified().count() == 0
