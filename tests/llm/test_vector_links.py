import math

import numpy as np
import pytest

from mediascope.llm import vector_links
from mediascope.llm.vector_links import linked_embeddings, linked_vectors


def brute_force(rows, least=0.9):
    """{position: (links, smallest id reachable)} of (id, vector) rows, from all pairs."""
    good = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    unit = np.array([rows[i][1] for i in good], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in zip(*np.nonzero(linked)):
        group[top(good[a])] = top(good[b])
    lowest = {}
    for i, (number, _) in enumerate(rows):
        lowest[top(i)] = min(lowest.get(top(i), number), number)
    count = dict(zip(good, linked.sum(axis=1)))
    return sorted((number, int(count.get(i, 0)), lowest[top(i)]) for i, (number, _) in enumerate(rows))


def around(rng, centre, count, spread):
    return centre + rng.standard_normal((count, len(centre))) * spread / math.sqrt(len(centre))


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((400, 32))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    side = np.eye(32)
    parts = [centres, around(rng, centres[0], 700, 0.15), around(rng, centres[1], 60, 0.3), np.repeat(centres[2:3], 300, axis=0)]
    # Two large groups that only a few vectors between them join.
    parts += [around(rng, side[0], 120, 0.03), around(rng, side[0] * math.cos(0.5) + side[1] * math.sin(0.5), 120, 0.03)]
    # A chain, whose ends are far apart.
    parts += [np.array([side[2] * math.cos(i * 0.2) + side[3] * math.sin(i * 0.2) for i in range(12)])]
    vectors = np.concatenate(parts)
    ids = rng.permutation(len(vectors))
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(6)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_odd_vectors(spark):
    rows = [(1, None), (2, [0.0] * 4), (3, [1.0, None, 0.0, 0.0]), (4, [math.nan] * 4), (5, []), (6, [1.0, 0.0, 0.0, 0.0]),
            (7, [1e30, 0.0, 0.0, 0.0]), (7, [1e-30, 0.0, 0.0, 0.0]), (8, [-1.0, 0.0, 0.0, 0.0]), (9, [1.0, 0.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows] + [(None, [2.0, 0.0, 0.0, 0.0], "x")], "point long, short array<float>, owner string")
    found = sorted((tuple(r) for r in linked_vectors(df, id="point", vector="short").collect()), key=str)
    assert found == sorted(
        [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 8, 9)] + [(6, 3, 6, True), (7, 3, 6, False), (7, 3, 6, False), (None, 3, 6, False)], key=str)
    assert linked_vectors(df.limit(0), id="point", vector="short").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_registered_columns(spark, data_root, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()]
    found = linked_embeddings(spark, f"{data_root}/{folder}").collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == brute_force(rows)


def test_vectors_are_never_broadcast(spark, tmp_path, monkeypatch):
    plans, exact = [], vector_links._cosines

    def recorded(pairs, points):
        found = exact(pairs, points)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(vector_links, "_cosines", recorded)
    # A small file of large vectors.
    spark.range(400).selectExpr("id AS vec_id", "array_repeat(CAST(id % 7 + 1 AS double), 300) AS embedding").write.parquet(str(tmp_path / "vectors"))
    assert linked_vectors(spark.read.parquet(str(tmp_path / "vectors"))).where("n_links = 399").count() == 400
    assert plans and not any("BroadcastHashJoin" in plan for plan in plans)
