"""Graph searches over lineage against a plain search, with cycles, diamonds and long chains."""

from __future__ import annotations

import random
from collections import deque

import pytest
from opslens.operators import dependencies

EDGES = "WorkspaceId string, SourceId string, TargetId string"


@pytest.fixture(scope="module")
def graph():
    rng = random.Random(2)
    chain = [("w", f"c{i}", f"c{i + 1}") for i in range(20)] + [("w", "c20", "c5")]
    diamond = [("w", "d0", "d1"), ("w", "d0", "d2"), ("w", "d1", "d3"), ("w", "d2", "d3"), ("w", "d3", "d3")]
    random_ones = [("v", f"r{rng.randrange(25)}", f"r{rng.randrange(25)}") for _ in range(40)]
    return chain + diamond + random_ones + [("w", None, "c3"), ("w", "c3", None), ("v", "c0", "c1")] + chain[:2]


def distances(edges, workspace, start):
    away, open_ = {start: 0}, deque([start])
    while open_:
        node = open_.popleft()
        for w, a, b in edges:
            if (w, a) == (workspace, node) and b is not None and b not in away:
                away[b] = away[node] + 1
                open_.append(b)
    return {n: d for n, d in away.items() if d}


def test_reachable_items_equal_a_breadth_first_search(spark, graph, monkeypatch):
    monkeypatch.setattr(dependencies, "MERGED_ROUNDS", 3)
    starts = [("w", "c0"), ("w", "c10"), ("w", "d0"), ("w", "d3"), ("v", "r1"), ("v", "r2"), ("w", "alone")]
    got = dependencies.reachable(spark.createDataFrame(starts, "WorkspaceId string, StartId string"),
                                 spark.createDataFrame(graph, EDGES)).collect()
    assert len(got) == len({tuple(r)[:3] for r in got})
    assert {(r["WorkspaceId"], r["StartId"], r["ItemId"]): r["Hops"] for r in got} == {
        (w, s, n): d for w, s in starts for n, d in distances(graph, w, s).items()}


def test_newest_upstream_equals_listing_all_pairs(spark, graph):
    rng = random.Random(3)
    nodes = sorted({(w, n) for w, *pair in graph for n in pair if n})
    times = {n: rng.randrange(8) for n in nodes if rng.random() < 0.7}  # many ties
    items = spark.createDataFrame([(w, n, t) for (w, n), t in times.items()], "WorkspaceId string, ItemId string, t long")
    got = dependencies.newest_upstream(items.selectExpr("WorkspaceId", "ItemId", "timestamp_seconds(t) AS At"),
                                       spark.createDataFrame(graph, EDGES)).selectExpr("*", "unix_seconds(UpstreamAt) AS t").collect()
    expected = {}
    for w, start in times:
        for node in distances(graph, w, start):
            offer = (-times[w, start], start)
            expected[w, node] = min(expected.get((w, node), offer), offer)
    assert {(r["WorkspaceId"], r["ItemId"]): (-r["t"], r["UpstreamItemId"]) for r in got} == expected
