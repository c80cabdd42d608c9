"""Graph operators on small graphs built here, checked against a sequential modularity optimiser."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from mediascope.operators import graph as G


def sequential_louvain_modularity(edges):
    """Modularity reached by a plain sequential Louvain (one vertex at a time, then contraction)."""
    adj = {}
    for a, b, w in edges:
        if a == b:
            continue
        adj.setdefault(a, {}).setdefault(b, 0.0)
        adj.setdefault(b, {}).setdefault(a, 0.0)
        adj[a][b] += w
        adj[b][a] += w
    m2 = sum(sum(n.values()) for n in adj.values())
    nodes = {v: {v} for v in adj}
    graph = {v: dict(n) for v, n in adj.items()}
    selfw = {v: 0.0 for v in adj}
    while True:
        k = {v: sum(graph[v].values()) + selfw[v] for v in graph}
        comm = {v: v for v in graph}
        tot = dict(k)
        improved = True
        moved_any = False
        while improved:
            improved = False
            for v in sorted(graph):
                c0 = comm[v]
                tot[c0] -= k[v]
                links = {}
                for u, w in graph[v].items():
                    links[comm[u]] = links.get(comm[u], 0.0) + w
                best, best_gain = c0, links.get(c0, 0.0) - k[v] * tot[c0] / m2
                for c, w in sorted(links.items()):
                    g = w - k[v] * tot[c] / m2
                    if g > best_gain + 1e-12:
                        best, best_gain = c, g
                comm[v] = best
                tot[best] += k[v]
                if best != c0:
                    improved = moved_any = True
        if not moved_any:
            break
        new_nodes, new_graph, new_self = {}, {}, {}
        for v, c in comm.items():
            new_nodes.setdefault(c, set()).update(nodes[v])
            new_self[c] = new_self.get(c, 0.0) + selfw[v]
            new_graph.setdefault(c, {})
            for u, w in graph[v].items():
                cu = comm[u]
                if cu == c:
                    new_self[c] += w
                else:
                    new_graph[c][cu] = new_graph[c].get(cu, 0.0) + w
        nodes, graph, selfw = new_nodes, new_graph, new_self
    member = {v: c for c, vs in nodes.items() for v in vs}
    return modularity_of(edges, member)


def modularity_of(edges, member):
    deg, inside, m2 = {}, 0.0, 0.0
    for a, b, w in edges:
        if a == b:
            continue
        m2 += 2 * w
        deg[a] = deg.get(a, 0.0) + w
        deg[b] = deg.get(b, 0.0) + w
        if member[a] == member[b]:
            inside += 2 * w
    tot = {}
    for v, d in deg.items():
        tot[member[v]] = tot.get(member[v], 0.0) + d
    return inside / m2 - sum(t * t for t in tot.values()) / (m2 * m2)


def run(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    rows = G.communities(df).collect()
    return {r["id"]: r["community"] for r in rows}


def test_two_cliques_joined_by_one_edge(spark):
    a = [f"a{i}" for i in range(6)]
    b = [f"b{i}" for i in range(6)]
    edges = [(x, y, 1.0) for x, y in itertools.combinations(a, 2)]
    edges += [(x, y, 1.0) for x, y in itertools.combinations(b, 2)]
    edges.append(("a0", "b0", 1.0))
    member = run(spark, edges)
    assert len({member[x] for x in a}) == 1
    assert len({member[x] for x in b}) == 1
    assert member["a0"] != member["b0"]


def test_star_forest_gives_one_community_per_star(spark):
    edges = []
    for s in range(5):
        for leaf in range(3 + s):
            edges.append((f"z{s}", f"m{s}_{leaf}", 1.0))
    member = run(spark, edges)
    assert len(set(member.values())) == 5
    for s in range(5):
        assert len({member[f"m{s}_{leaf}"] for leaf in range(3 + s)} | {member[f"z{s}"]}) == 1


@pytest.mark.parametrize("seed", [1, 2])
def test_modularity_close_to_sequential_optimiser(spark, seed):
    rnd = random.Random(seed)
    groups = [[f"g{g}_{i}" for i in range(12)] for g in range(4)]
    edges = []
    for grp in groups:
        for x, y in itertools.combinations(grp, 2):
            if rnd.random() < 0.5:
                edges.append((x, y, 1.0))
    flat = [v for grp in groups for v in grp]
    for _ in range(10):
        x, y = rnd.sample(flat, 2)
        edges.append((x, y, 1.0))
    member = run(spark, edges)
    q = modularity_of(edges, member)
    assert q >= sequential_louvain_modularity(edges) - 0.02
    assert q >= 0.3
    assert set(member) == {v for e in edges for v in e[:2]}


def test_community_edges_counts_within_and_between(spark):
    edges = spark.createDataFrame([("1", "2", 1.0), ("2", "3", 2.0), ("3", "4", 1.0)], "src string, dst string, weight double")
    memb = spark.createDataFrame([("1", "x"), ("2", "x"), ("3", "y"), ("4", "y")], "id string, community string")
    got = {(r["a"], r["b"]): (r["edges"], r["weight"]) for r in G.community_edges(edges, memb).collect()}
    assert got == {("x", "x"): (1, 1.0), ("x", "y"): (1, 2.0), ("y", "y"): (1, 1.0)}


def test_degrees_ignore_self_loops_and_parallel_edges(spark):
    edges = spark.createDataFrame([("1", "2"), ("2", "3"), ("2", "4"), ("3", "4"), ("4", "3"), ("5", "5")], "src string, dst string")
    got = {r["id"]: r["degree"] for r in G.degrees(edges).collect()}
    assert got == {"1": 1, "2": 3, "3": 2, "4": 2}


def test_summary_groups_vertices_with_equal_neighbourhoods(spark):
    v = spark.createDataFrame([("p1", "person"), ("p2", "person"), ("m1", "msg"), ("m2", "msg"), ("m3", "msg")], "id string, type string")
    e = spark.createDataFrame([("p1", "m1", "posted"), ("p1", "m2", "posted"), ("p2", "m3", "posted")], "src string, dst string, type string")
    groups = {r["id"]: r["group"] for r in G.summarize_graph(v, e, ["type"]).collect()}
    assert groups["p1"] == groups["p2"]
    assert groups["m1"] == groups["m2"] == groups["m3"]
    assert groups["p1"] != groups["m1"]
