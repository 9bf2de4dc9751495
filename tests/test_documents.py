"""Type-strict document reads, the keyed view, the selector and field
coverage, on bodies written out here (all made up for the tests)."""

import json

import pytest
from pyspark.sql import types as T

from starmart.operators import documents as docs
from starmart.sources import schemas

BODIES = {
    "a": {"edition_year": 2021, "vote": 5, "vote_mode": "Facebook", "participant_name": "Aria",
          "viewer_sk": 1, "cost": 0.5},
    "b": {"edition_year": "2021", "vote": 4, "vote_mode": "TV", "participant_name": "Brio"},
    "c": {"edition_year": None, "vote": 3, "vote_mode": "TV"},
    "d": {"vote": 2, "vote_mode": "TV"},
    "e": {"edition_year": 0, "vote": 1},
    "f": {"edition_year": 2020, "vote_mode": "Instagram", "vote": 2.5, "viewer_sk": 7},
    "g": {"edition_year": 2020, "vote_mode": "instagram", "vote": 1, "viewer_sk": 8},
    "h": {"edition_year": 2020, "vote_mode": "Instagram", "vote": 4, "viewer_sk": 9,
          "note": "x" * 50},
    "i": {"_deleted": True},
    "k": {"edition_year": True, "vote": 1},
    "l": {"edition_year": "", "vote": 1},
    "m": {"edition_year": 2020, "vote_mode": "Instagram ", "vote": 3},
}
RAW = {"j": '{"edition_year": 2021, "vote": 3', "n": "[1, 2]"}


@pytest.fixture(scope="module")
def store(spark):
    rows = [(k, "1-x", json.dumps(v)) for k, v in BODIES.items()] + \
           [(k, "1-x", v) for k, v in RAW.items()]
    return spark.createDataFrame(rows, schemas.DOC_STORE)


def test_kinds_of_variant_values(spark):
    df = spark.createDataFrame([('{"a": 1, "b": 1.5, "c": "x", "d": null, "e": [1]}',)], "body string")
    parsed = docs.parse_bodies(df)
    row = parsed.select(*[docs.json_kind(docs.field_value(parsed["_doc"], f)).alias(f)
                          for f in "abcdez"]).first()
    assert tuple(row) == ("integer", "decimal", "string", "null", "array", None)
    assert parsed.select(docs.typed_field(parsed["_doc"], "a", T.LongType())).first()[0] == 1
