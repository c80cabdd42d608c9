import re
from collections import Counter

import pytest
from tests.llm.texts import mixed_texts

from mediascope.llm.super_kmers import drop_repeated_passages

LAST = 1 << 62


def expected(rows, window):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, LAST), LAST if i is None else i)
    out = Counter()
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < (LAST if i is None else i):
                gone.update(range(k, k + window))
        out[i, len(words), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    return out


@pytest.mark.parametrize("window", [10, 50])
def test_removes_exactly_what_earlier_documents_have(spark, window):
    texts = mixed_texts(3)
    rows = [(None if i % 17 == 5 else 100 - i // 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, owner int").repartition(5)
    found = drop_repeated_passages(docs, window=window).collect()
    want = expected(rows, window)
    assert Counter((r.doc_id, r.n_words, r.kept) for r in found) == want
    assert sum(n for _, n, _ in want) > sum(len(k.split()) for _, _, k in want)


def test_no_rows(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
