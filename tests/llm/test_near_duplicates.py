import re
from collections import Counter

import pytest
from tests.llm.texts import mixed_texts

from mediascope.llm.near_duplicates import components, near_duplicates


def expected(rows, size, percent):
    sets = []
    for _, t in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    out = Counter()
    for i, (id, _) in enumerate(rows):
        least = min((rows[j][0] for j in range(len(rows)) if root(j) == root(i) and rows[j][0] is not None), default=None)
        out[id, len(sets[i]), least, id == least] += 1
    return out


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, size, percent):
    texts = mixed_texts(5)
    for base in ("a b c d e f g h i", "q w e r t", "one two three four five six seven eight nine ten eleven twelve"):
        words = base.split()
        texts += [base, base.upper(), " ".join(words[1:]), " ".join(words[:-1]), " ".join([*words, "more"])]
    # a chain: each text is close to the next one only
    long = [str(i) for i in range(200)]
    texts += [" ".join(long[k * 12 :] + [f"n{i}" for i in range(k * 12)]) for k in range(8)]
    # a crowd of different near copies
    texts += [" ".join([*long[:150], f"end{i}"]) for i in range(60)]
    rows = [(None if i == 7 else 3 * i + 1, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, component int").repartition(5)
    found = near_duplicates(docs, words=size, percent=percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, bool(r.kept)) for r in found) == expected(rows, size, percent)


def test_pairs_whose_sketches_differ_more_than_their_sets(spark):
    # 400 of 500 words are shared: exactly at the threshold. The sketches of these pairs share 19 values of 32 at most.
    texts = [" ".join([*(f"w{k}.{i}" for i in range(400)), *(f"{side}{k}.{i}" for i in range(50))]) for k in (20, 88, 224, 343) for side in "ab"]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=1, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i in range(8)}


def test_short_texts_with_one_more_word(spark):
    texts = [" ".join(f"w{k}.{i}" for i in range(n)) for k in range(40) for n in (8, 9)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i in range(80)}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(i, 5) for i in range(6, 30)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 30)}


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
