"""Name suggestions against a comparison of all names."""

import random

from starmart.operators.similar import within_edits
from starmart.plans import jobs
from starmart.plans.names import suggest_act_names

from compare import duck
from sample_data import data


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_near_pair_is_missed(spark):
    random.seed(8)
    texts = ["", "a", "é", "ab", "日本", None, *("".join(random.choices("abé", k=random.randint(1, 12))) for _ in range(250))]
    left, right = texts[::2] + ["ab", "ab"], texts[1::2] + ["ab"]
    for most in (0, 1, 2):
        found = within_edits(spark.createDataFrame([(t,) for t in left], "x string"), spark.createDataFrame([(t,) for t in right], "y string"), most)
        expected = {(a, b, edits(a, b)) for a in left for b in right if None not in (a, b) and edits(a, b) <= most}
        rows = [tuple(row) for row in found.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected


def test_planted_misspellings_get_their_act(spark):
    """Names made up for this test."""
    acts = spark.createDataFrame([("Émile Blue",), ("Émile Blue",), ("emile blau",), ("Nora",), ("Nor",), ("Zed & Co",)], "participant_name string")
    votes = [(1, "Émile Blue"), (2, " EMILE BLUE"), (3, "Emil Blue"), (3, "Emil Blue"), (4, "Emil Blue"), (5, "Norb"), (6, "someone else"), (7, None)]
    found = suggest_act_names(spark.createDataFrame(votes, "ballot_id long, participant_name string"), acts)
    assert {tuple(row) for row in found.collect()} == {
        (" EMILE BLUE", "Émile Blue", 0, 1), ("Emil Blue", "Émile Blue", 1, 2), ("Norb", "Nora", 1, 1), ("Norb", "Nor", 1, 1),
        ("someone else", None, None, 1)}


def test_every_unknown_name_appears(spark):
    found = jobs.suggest_act_names(spark, data("odd")).collect()
    unknown = duck(data("odd")).execute("""SELECT participant_name, count(DISTINCT ballot_id) FROM ballots
        WHERE participant_name NOT IN (SELECT participant_name FROM performers WHERE participant_name IS NOT NULL) GROUP BY 1""").fetchall()
    assert {(row.participant_name, row.ballots) for row in found} == set(unknown)
    assert len({(row.participant_name, row.suggestion) for row in found}) == len(found)
