"""A small hand-checkable competition: three counties, two age bands,
editions 2013-2023, three acts, four viewers and sixteen votes (all names
made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from starmart.sources import schemas
from starmart.sources.tables import RawTables

COUNTIES = [(1, "Dublin", "East", 1), (2, "Cork", "South", 1), (3, "Galway", "West", 1)]
AGE_BANDS = [(1, "18-24"), (2, "25-34")]
EDITIONS = [(y, 1, dt.date(y, 4, 1)) for y in range(2013, 2024)]
PERFORMERS = [("Aria", 1, "pop", 2010), ("Brio", 2, "rock", 2011), ("Coda", 3, "folk", 2012)]
AUDIENCE = [(1, 1, 1, None), (2, 2, 2, None), (3, 1, 1, None), (4, 2, 3, None)]

# viewer, edition, date, participant, category, mode, vote
VOTES = [
    (1, 2013, "2013-05-01", "Aria", 1, "Facebook", 3),
    (3, 2013, "2013-05-01", "Aria", 1, "TV", 5),
    (2, 2013, "2013-05-01", "Brio", 2, "Phone", 4),
    (1, 2015, "2015-05-01", "Brio", 1, "Instagram", 2),
    (1, 2016, "2016-05-01", "Brio", 1, "Instagram", 2),
    (2, 2019, "2019-05-01", "Aria", 1, "Phone", 1),
    (2, 2019, "2019-05-02", "Aria", 1, "Post", 1),
    (3, 2019, "2019-05-01", "Aria", 3, "Post", 2),
    (3, 2020, "2020-05-01", "Brio", 1, "Instagram", 4),
    (3, 2020, "2020-05-01", "Aria", 1, "TV", 2),
    (1, 2021, "2021-05-01", "Aria", 1, "Facebook", 5),
    (1, 2022, "2022-05-01", "Aria", 1, "TV", 4),
    (3, 2022, "2022-05-01", "Aria", 1, "Phone", None),
    (2, 2022, "2022-05-01", "Brio", 2, "TV", 5),
    (2, 2022, "2022-05-01", "Aria", 1, "Facebook", 3),
    (1, 2023, "2023-05-01", "Aria", 1, "TV", 1),
]

# Expected cost and (participant, viewer, time) keys of each vote, in order.
EXPECTED = [
    ("0.20", (1, 1, 1)), ("0.50", (1, 4, 1)), ("0.00", (2, 3, 1)), ("0.20", (2, 1, 2)),
    ("0.50", (2, 1, 3)), ("1.00", (1, 2, 4)), (None, (1, 2, 5)), (None, (1, 5, 4)),
    ("0.50", (2, 4, 6)), ("1.00", (1, 4, 6)), ("0.50", (1, 1, 7)), ("1.00", (1, 1, 8)),
    ("1.00", (1, 4, 8)), ("0.00", (2, 3, 8)), ("0.50", (1, 2, 8)), (None, (1, 1, 9)),
]


def ballot_rows(votes=VOTES):
    rows = []
    for i, (viewer, year, date, name, cat, mode, vote) in enumerate(votes):
        day = dt.date.fromisoformat(date)
        cast = dt.datetime(day.year, day.month, day.day, 20, 0, i, tzinfo=dt.timezone.utc)
        rows.append((1000 + i, viewer, year, day, name, cat, mode, vote, cast,
                     cast + dt.timedelta(seconds=3)))
    return rows


def raw_tables(spark: SparkSession, *, votes=VOTES, performers=PERFORMERS, audience=AUDIENCE,
               counties=COUNTIES, editions=EDITIONS, ballots=None) -> RawTables:
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)
    return RawTables(
        counties=frame(counties, schemas.COUNTIES),
        age_bands=frame(AGE_BANDS, schemas.AGE_BANDS),
        editions=frame(editions, schemas.EDITIONS),
        performers=frame(performers, schemas.PERFORMERS),
        audience=frame(audience, schemas.AUDIENCE),
        ballots=frame(ballots if ballots is not None else ballot_rows(votes), schemas.BALLOTS),
    )
