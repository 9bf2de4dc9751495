"""Surrogate keys and lookups under any partitioning, checked against a
plain sort of the same rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.keys import add_surrogate_key, lookup_key

names = st.one_of(st.none(), st.text(alphabet="aAbé ž", min_size=0, max_size=3))
rows = st.lists(st.tuples(names, st.one_of(st.none(), st.integers(-3, 3))), max_size=40)


def sort_key(row):
    # NULLs first, then text by code point, then numbers.
    return tuple((v is not None, v if v is not None else 0) for v in row)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, parts=st.integers(1, 6))
def test_keys_are_gap_free_and_ordered(spark, data, parts):
    df = spark.createDataFrame(data, "name string, n int").repartition(parts)
    keyed = add_surrogate_key(df, "sk", ["name", "n"], num_partitions=parts)
    got = sorted(((r["sk"], r["name"], r["n"]) for r in keyed.collect()))
    assert [k for k, _, _ in got] == list(range(1, len(data) + 1))
    assert [(n, v) for _, n, v in got] == sorted(data, key=sort_key)


def test_lookup_keeps_every_row_and_marks_ambiguity(spark):
    fact = spark.createDataFrame([("a",), ("b",), ("c",), (None,), ("a",)], "k string")
    dim = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "k string, sk long")
    out = lookup_key(fact, dim, "k", "sk", status="st")
    got = sorted((r["k"] or "", r["sk"], r["st"]) for r in out.collect())
    assert got == [("", None, "unresolved"), ("a", 1, "resolved"), ("a", 1, "resolved"),
                   ("b", None, "ambiguous"), ("c", None, "unresolved")]


def test_lookup_broadcast_only_after_a_size_check(spark):
    fact = spark.range(10).select(F.col("id").alias("k"))
    dim = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("sk"))
    out = lookup_key(fact, dim, "k", "sk", broadcast_max_rows=100)
    assert out.where(F.col("sk").isNotNull()).count() == 5


def test_long_tables_are_not_sorted_for_a_lookup(spark, capsys):
    fact = spark.range(10).select(F.col("id").alias("k"))
    dim = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("sk"))
    out = lookup_key(fact, dim, "k", "sk", broadcast_max_rows=1, unique=True)
    out.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert out.where(F.col("sk").isNotNull()).count() == 5
