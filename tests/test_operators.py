"""The general operators on small rows built here, including odd ones
(NULLs, repeats, text that differs only in case or spaces)."""

import json
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import (Rule, as_json, decode, first_match, iso_date, money,
                                        seconds_between, utc_hour)
from starmart.operators import documents as docs
from starmart.operators.checks import ambiguous_keys, key_violations, orphans, too_long
from starmart.operators.transform import (conform, enrich, members, present_in, slice_by, stage,
                                          where_same)

from fixture import raw_tables


def test_stage_widens_an_empty_copy_and_appends_by_name(spark):
    template = spark.createDataFrame([("x", 1)], "name string, county_id int")
    rows = spark.createDataFrame([(2, "y")], "county_id int, name string")
    staged = stage(template, {"county_name": T.StringType()}, rows)
    assert staged.columns == ["name", "county_id", "county_name"]
    assert [tuple(r) for r in staged.collect()] == [("y", 2, None)]


def test_conform_maps_by_name_and_casts(spark):
    df = spark.createDataFrame([("7", "Cork")], "id string, label string")
    schema = T.StructType([T.StructField("county_id", T.IntegerType()),
                           T.StructField("label", T.StringType())])
    out = conform(df, {"county_id": "id"}, schema)
    assert out.schema == schema and out.first() == (7, "Cork")


def test_slices_and_same_value(spark):
    df = spark.createDataFrame([(1, "TV", "a", "a"), (2, "Phone", "a", None), (3, None, "b", "c"),
                                (4, "tv", None, None)], "id int, mode string, x string, y string")
    assert [r.id for r in slice_by(df, {"mode": "TV"}).collect()] == [1]
    assert sorted(r.id for r in slice_by(df, {"mode": ["TV", "Phone"]}).collect()) == [1, 2]
    assert [r.id for r in where_same(df, "x", "y").collect()] == [1]


def test_joins_and_members(spark):
    people = spark.createDataFrame([(1, 10), (2, 20), (3, None), (1, 10)], "id int, c int")
    counties = spark.createDataFrame([(10, "Cork")], "c int, name string")
    assert sorted(tuple(r) for r in enrich(people, [(counties, "c")]).collect()) == [
        (10, 1, "Cork"), (10, 1, "Cork")]
    seen = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x")], "id int, tag string")
    assert present_in(people, seen, "id").count() == 3
    assert present_in(people, seen, "id", carry=["tag"]).count() == 5
    assert members(people, ["id", "c"]).count() == 3


def test_checks(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b")], "k int, t string")
    assert sorted((r.k, r.t, r.row_count) for r in key_violations(rows, ["k", "t"]).collect()) == [
        (1, "a", 2), (2, None, 1)]
    dim = spark.createDataFrame([(1,), (1,), (3,)], "k int")
    assert sorted(r.k for r in orphans(rows, dim, "k").collect()) == [2]
    amb = ambiguous_keys(rows, dim, "k").collect()
    assert [(r.k, r.member_count, r.ballot_rows) for r in amb] == [(1, 2, 2)]
    long_ = too_long(spark.createDataFrame([("ab",), ("abc",), ("abc",), ("é" * 3,)], "m string"),
                     {"m": 2}, table="t").collect()
    assert sorted((r.column_name, r.value, r.length, r.row_count) for r in long_) == [
        ("t.m", "abc", 3, 2), ("t.m", "ééé", 3, 1)]


def test_scalar_functions(spark):
    df = spark.createDataFrame([(1, None, "2021-03-04")], "code int, other int, d string")
    row = df.select(
        decode("code", {1: "audience", 2: "experts jury"}).alias("a"),
        decode("other", {1: "audience"}).alias("b"),
        money(F.lit(Decimal("1.005"))).alias("m"),
        iso_date(F.to_date("d")).alias("iso"),
        as_json([F.col("code"), F.col("other")]).alias("j"),
        first_match([Rule("x", equals={"other": 1}), Rule("y", between={"code": (0, 2)})],
                    "z").alias("f"),
    ).first()
    assert row.a == "audience" and row.b is None and row.m == Decimal("1.01")
    assert row.iso == "2021-03-04" and json.loads(row.j) == {"code": 1, "other": None}
    assert row.f == "y"
    times = spark.createDataFrame([("2021-01-01 23:59:59.9", "2021-01-02 00:00:10.4")], "a string, b string") \
        .select(F.to_timestamp("a").alias("a"), F.to_timestamp("b").alias("b"))
    t = times.select(seconds_between("a", "b").alias("s"), seconds_between("b", "a").alias("n"),
                     utc_hour("b").alias("h")).first()
    assert (t.s, t.n, t.h) == (10, -10, 0)


def test_selector_page(spark):
    # Bodies made up for the test.
    store = spark.createDataFrame([(f"d{i}", json.dumps({"year": 2020, "v": i})) for i in range(5)],
                                  "doc_id string, body string")
    page = docs.find(docs.parse_bodies(store), {"year": 2020}, {"v": T.IntegerType()}, limit=2)
    assert [r.v for r in page.collect()] == [0, 1]


def test_spread_only_touches_coarse_inputs(spark):
    from starmart.runtime import spread
    coarse = spark.range(100).coalesce(1)
    fine = spark.range(100).repartition(16)
    assert spread(coarse, 8).rdd.getNumPartitions() == 8
    assert spread(fine, 8) is fine
    assert sorted(r.id for r in spread(coarse, 8).collect()) == list(range(100))


def test_spread_leaves_tables_that_fill_most_cores(spark):
    from starmart.runtime import spread
    most = spark.range(100).coalesce(1).repartition(7)
    assert spread(most, 8) is most
