import hashlib
import math
import random

import numpy as np
import pytest

from mediascope.llm.vector_codes import coded_embeddings, compress_vectors, nearest


def brute_force(rows, parts=4, entries=256, rounds=4):
    """{(id, label): (code, error)} and the codebooks, by plain loops over (id, vector, label) rows."""
    kept = [(i, [math.floor(1024 * x) for x in v], lab) for i, v, lab in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in sorted(kept, key=lambda r: r[0])[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda v, p: min((far(cut(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for _, v, _ in kept:
            for p in range(parts):
                groups[p][best(v, p)[1]].append(cut(v, p))
        books = [[[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups[p], books[p])] for p in range(parts)]
    found = {}
    for i, v, lab in kept:
        near = [best(v, p) for p in range(parts)]
        found[i] = ("".join(f"{e:02x}" for _, e in near), sum(d for d, _ in near), lab)
    return found, books


def check(spark, rows, **sizes):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    rows = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    expected, expected_books = brute_force(rows, **sizes)
    found, books = compress_vectors(df, **sizes)
    found = found.collect()
    assert books.tolist() == expected_books
    assert {r.vec_id: (r.code, r.error, r.label) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r.label_error == sum(e for _, e, lab in expected.values() if lab == r.label)


def test_codes_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i * 37 % 1009, [rng.gauss(0, 0.2) for _ in range(8)], rng.choice([1, 2, None])) for i in range(300)]
    rows += [(2000, None, 1), (2001, [0.1, None] * 4, 1), (2002, [math.nan] * 8, 1), (2003, [math.inf] * 8, None), (2004, [], 1)]
    rows += [(3000 + i, rows[0][1], 1) for i in range(100)]
    check(spark, rows, entries=20, rounds=3)
    check(spark, rows[:7])


def test_large_components_and_ties():
    rows = np.array([[5, 60_000], [-7, -60_000]])
    entry, distance = nearest(rows, np.array([[[5, 59_999], [5, 60_001], [0, 0]]]))
    assert entry.tolist() == [[0], [2]]
    assert distance.tolist() == [[1], [49 + 3_600_000_000]]


def test_empty_and_uneven_tables(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    found, books = compress_vectors(none)
    assert found.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 6, 1)], none.schema))


def test_registered_columns(spark, odd):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    expected, books = brute_force(rows, rounds=4)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    found = coded_embeddings(spark, odd).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == {i: x[:2] for i, x in expected.items()}
    assert {r.codebooks_sha256 for r in found} == {digest}
    sums = {}
    for _, error, label in expected.values():
        sums[label] = sums.get(label, 0) + error
    assert all(r.label_error == sums[expected[r.vec_id][2]] for r in found)
