"""Graph, rating, model and sketch jobs against brute-force versions on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtside import jobs
from courtside.operators import graph, logistic
from courtside.sources import tables
from tests.test_plans import plan_text


def test_components_match_union_find(spark, sf_small):
    got = {r.player_id: (r.pool, r.size) for r in jobs.player_pools(spark, sf_small).collect()}
    m = tables.matches(spark, sf_small).select("player1_id", "player2_id").toPandas()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in m.itertuples(index=False):
        for x in (a, b):
            if not pd.isna(x):
                parent.setdefault(int(x), int(x))
        if not pd.isna(a) and not pd.isna(b):
            ra, rb = find(int(a)), find(int(b))
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    assert got == want


def _chain_graph(spark, length):
    """A path of ``length`` nodes with shuffled ids, a triangle, a self-loop node and a lone node.

    Labels travel one hop per round, so the path needs about ``length`` rounds.
    """
    ids = [int(x) for x in np.random.default_rng(7).permutation(np.arange(1000, 1000 + length))]
    edges = [(a, b) for a, b in zip(ids, ids[1:])]
    edges += [(5, 6), (6, 7), (7, 5), (9, 9), (5, 6)]
    nodes = spark.createDataFrame([(x,) for x in [*ids, 5, 6, 7, 9, 11]], "node long")
    want = {x: min(ids) for x in ids} | {5: 5, 6: 5, 7: 5, 9: 9, 11: 11}
    return nodes, spark.createDataFrame(edges, "src long, dst long"), want


def test_components_fail_when_not_settled(spark):
    nodes, edges, _ = _chain_graph(spark, 100)
    with pytest.raises(RuntimeError):
        graph.connected_components(spark, nodes, edges, max_rounds=2)


@pytest.fixture
def round_plans(spark, monkeypatch):
    """Plans of everything that is checkpointed during the test."""
    plans, frame = [], type(spark.range(0))
    checkpoint = frame.checkpoint

    def noted(df, *args, **options):
        plans.append(plan_text(df))
        return checkpoint(df, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", noted)
    return plans


def test_components_send_no_table_through_the_driver(spark, round_plans):
    nodes, edges, _ = _chain_graph(spark, 20)
    found = graph.connected_components(spark, nodes, edges)
    assert len(round_plans) > 2 and "Broadcast" not in "".join(round_plans) + plan_text(found)


def test_pagerank_sends_no_table_through_the_driver(spark, round_plans):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0)], "src long, dst long, weight double")
    graph.pagerank(spark, edges)
    assert len(round_plans) > 3 and "Broadcast" not in "".join(round_plans)


def test_pagerank_matches_power_iteration(spark):
    # Made-up results: loser -> winner edges, node 4 never wins, node 5 never loses.
    edges = [(1, 2), (2, 3), (3, 1), (1, 3), (4, 3), (2, 5), (3, 5)]
    df = spark.createDataFrame([(a, b, 1.0) for a, b in edges], "src long, dst long, weight double")
    got = {r.node: r.score for r in graph.pagerank(spark, df).collect()}
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[b], idx[a]] += 1
    out = m.sum(axis=0)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        follow = np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - 0.85) / n + 0.85 * (m @ follow + r[out == 0].sum() / n)
    assert sum(got.values()) == pytest.approx(1.0)
    for node in nodes:
        assert got[node] == pytest.approx(r[idx[node]], rel=1e-8)


def _runs_by_brute_force(rows):
    """Maximal runs of equal non-null values per key, in (t, tag) order, as (k, v, length, first tag, index)."""
    out = []
    for k in sorted({r[0] for r in rows}):
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[3]))
        i = index = 0
        while i < len(seq):
            j = i
            while j + 1 < len(seq) and seq[i][2] is not None and seq[j + 1][2] == seq[i][2]:
                j += 1
            if seq[i][2] is not None:
                out.append((k, seq[i][2], j - i + 1, seq[i][3], index))
            index += 1
            i = j + 1
    return out


def test_quantile_sketches_stay_within_rank_error(spark, sf_mid):
    got = jobs.approx_serve_speed_quantiles(spark, sf_mid).collect()
    pts = tables.points(spark, sf_mid)
    m = tables.matches(spark, sf_mid).select("match_id", "season").distinct()
    exact = (
        pts.filter("PointNumber is not null and PointNumber not in ('0X','0Y') and ServeNumber in (1,2) and Speed_MPH > 0")
        .join(m, "match_id")
        .select("season", F.substring("match_id", 16, 1).alias("draw"), "ServeNumber", "Speed_MPH")
        .toPandas()
    )
    for row in got:
        values = np.sort(exact[(exact.season == row.season) & (exact.draw == row.draw) & (exact.ServeNumber == row.ServeNumber)].Speed_MPH.to_numpy())
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_matches_lists_every_match_above_one_percent(spark, sf_small):
    got = {r.match_id: r for r in jobs.heavy_matches(spark, sf_small).collect()}
    counts = tables.points(spark, sf_small).groupBy("match_id").count().toPandas()
    total = counts["count"].sum()
    for match_id, n in counts.itertuples(index=False):
        share = n / total
        if share > 0.01:
            assert got[match_id].rows == n and got[match_id].share == pytest.approx(share)
        if share < 0.005:
            assert match_id not in got


def test_logistic_fit_gives_a_constant_zero_feature_no_weight(spark):
    # Made-up rows: one informative feature, and a column that is 0 everywhere (a singular Hessian).
    rng = np.random.default_rng(3)
    x = rng.normal(size=400)
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.3 + 1.2 * x)))).astype(float)
    df = spark.createDataFrame(
        [(1.0, float(a), 0.0, float(b)) for a, b in zip(x, y)], "intercept double, x double, z double, y double"
    )
    full, n = logistic.fit_logistic(df, ["intercept", "x", "z"], "y")
    reduced, _ = logistic.fit_logistic(df, ["intercept", "x"], "y")
    assert n == 400
    assert full[2] == 0.0
    assert np.allclose(full[:2], reduced, rtol=1e-8, atol=1e-10)
