"""What the audiences of acts share, against a plain count."""

import fixture
import pytest
from starmart.plans.ballots import repeat_voting_days


def test_only_repeated_votes_are_counted(spark, capsys):
    votes_cast = [(1, 2013, "2013-05-01", "Aria", 1, "TV", 3)] * 3 + [(1, 2013, "2013-05-01", "Brio", 1, "TV", 3),
                                                                     (2, 2013, "2013-05-01", "Aria", 1, "TV", 3)]
    sent = fixture.ballot_rows(votes_cast)
    resent = [sent[0], sent[3], sent[3]]
    nameless = [(2000 + i, *sent[0][1:4], None, *sent[0][5:]) for i in range(2)]
    found = repeat_voting_days(fixture.raw_tables(spark, ballots=sent + resent + nameless).ballots)
    assert [(r.viewer_id, r.participant_name, r.ballots) for r in found.collect()] == [(1, "Aria", 3)]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
