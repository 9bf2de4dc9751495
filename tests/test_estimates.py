"""Estimates checked against exact answers from DuckDB, within their
allowed errors, and graph results against brute-force solutions."""

import math

import numpy as np
import pytest

from starmart.plans import jobs

from compare import duck
from sample_data import data

SAMPLE = data("sf0.01")


@pytest.fixture(scope="module")
def con():
    return duck(SAMPLE)


def test_distinct_viewers_by_edition_within_five_percent(spark, con):
    exact = dict(con.execute("SELECT edition_year, count(DISTINCT viewer_id) FROM ballots "
                             "WHERE viewer_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_distinct_viewers_by_edition(spark, SAMPLE).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_distinct_supporters_within_bound(spark, con):
    exact = dict(con.execute("SELECT participant_name, count(DISTINCT viewer_id) FROM ballots "
                             "WHERE viewer_id IS NOT NULL AND participant_name IS NOT NULL "
                             "GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in
           jobs.approx_distinct_viewers_per_participant(spark, SAMPLE).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2)


def test_quantiles_within_rank_bound(spark, con):
    counts = {}
    for year, n in con.execute(
            "SELECT edition_year, count(DISTINCT ballot_id) FROM ballots WHERE viewer_id IS NOT NULL "
            "AND edition_year IS NOT NULL GROUP BY edition_year, viewer_id").fetchall():
        counts.setdefault(year, []).append(n)
    got = jobs.approx_votes_per_viewer_quantiles(spark, SAMPLE).collect()
    assert len(got) == 3 * len(counts)
    for r in got:
        values = sorted(counts[r["edition_year"]])
        n = len(values)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_threshold(spark, con):
    shares = con.execute("""
        SELECT edition_year, participant_name, count(DISTINCT ballot_id) AS n
        FROM ballots WHERE edition_year IS NOT NULL AND participant_name IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    totals = dict(con.execute("SELECT edition_year, count(DISTINCT ballot_id) FROM ballots "
                              "WHERE edition_year IS NOT NULL AND participant_name IS NOT NULL "
                              "GROUP BY 1").fetchall())
    got = {(r[0], r[1]): r[2] for r in jobs.approx_heavy_hitter_participants(spark, SAMPLE).collect()}
    for year, name, n in shares:
        share = n / totals[year]
        if share >= 0.01:
            assert abs(got[(year, name)] - n) <= 0.01 * n
        if share < 0.009:
            assert (year, name) not in got


def test_vote_rings_match_union_find(spark, con):
    edges = con.execute("SELECT viewer_id, participant_name FROM ballots WHERE viewer_id IS NOT NULL "
                        "AND participant_name IS NOT NULL GROUP BY 1, 2 "
                        "HAVING count(DISTINCT ballot_id) >= 20").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for v, a in edges:
        parent[find(("v", v))] = find(("a", a))
    groups = {}
    for v, a in edges:
        groups.setdefault(find(("v", v)), set()).add(("v", v))
        groups.setdefault(find(("v", v)), set()).add(("a", a))
    want = {}
    for members in groups.values():
        viewers = sorted(m[1] for m in members if m[0] == "v")
        acts = [m for m in members if m[0] == "a"]
        if len(viewers) >= 2:
            for v in viewers:
                want[v] = (viewers[0], len(viewers), len(acts))
    got = {r["viewer_id"]: (r["component_id"], r["viewers"], r["acts"])
           for r in jobs.vote_ring_components(spark, SAMPLE).collect()}
    assert got == want


def test_pagerank_counts_isolated_nodes(spark):
    from starmart.operators.graph import pagerank
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, weight double")
    extra = spark.createDataFrame([("c",)], "node string")
    ranks = {r.node: r.rank for r in pagerank(edges, nodes=extra).collect()}
    # c has no edges: it is dangling and receives only teleport and dangling mass.
    assert set(ranks) == {"a", "b", "c"} and abs(sum(ranks.values()) - 1) < 1e-12
    assert ranks["c"] < ranks["a"] and abs(ranks["a"] - ranks["b"]) < 1e-12


def test_county_rank_solves_the_pagerank_equation(spark):
    from starmart.plans.build import ensure_star
    from starmart.runtime import output_root
    star = ensure_star(spark, SAMPLE, output_root(spark)).star(spark)
    pairs = star.flatten(["viewer_county", "participant_county"])
    flows = pairs.dropna().groupBy("viewer_county", "participant_county").count().collect()
    named = pairs.collect()
    nodes = sorted({r[0] for r in named if r[0] is not None}
                   | {r[1] for r in named if r[1] is not None})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in flows:
        w[index[a], index[b]] += c
    out = w.sum(axis=1)
    n, d = len(nodes), 0.85
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    g = d * p + (1 - d) / n
    rank = np.linalg.solve(np.eye(n) - g.T + np.ones((n, n)) / n, np.ones(n) / n)
    got = {r["county_name"]: r["rank"] for r in jobs.county_vote_flow_rank(spark, SAMPLE).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for name, i in index.items():
        assert abs(got[name] - rank[i]) < 1e-9
