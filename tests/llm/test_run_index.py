import hashlib
from collections import Counter

import numpy as np
import pytest
from tests.llm.texts import mixed_texts

from mediascope.llm.run_index import drop_repeated_strings, match_lengths


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        edge = np.flatnonzero(np.diff(np.concatenate(([False], gone)).astype(int)))
        out.append((bytes(b for b, g in zip(t, gone) if not g), [(int(a), int(b)) for a, b in zip(edge[::2], edge[1::2])]))
    return out


@pytest.mark.parametrize("text", [b"banana banana\xff", b"aaaaaaaaaaaaaaaa", b"abcabcabcabcab\xffabcabd\xff", b"x", bytes(range(200))])
def test_match_lengths_equal_brute_force(text):
    def longest(i):
        return max(n for n in range(len(text) - i + 1) if n == 0 or any(text[j : j + n] == text[i : i + n] and j != i for j in range(len(text) - n + 1)))

    assert match_lengths(np.frombuffer(text, np.uint8)).tolist() == [longest(i) for i in range(len(text))]


@pytest.mark.parametrize("length", [64, 200])
def test_removes_exactly_the_repeated_strings(spark, length):
    texts = mixed_texts()
    ids = [None if i % 17 == 5 else i // 2 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, kept string, _a int").repartition(5)
    found = drop_repeated_strings(docs, length=length).collect()
    want = Counter((i, k, tuple(r)) for i, (k, r) in zip(ids, expected(texts, length)))
    assert Counter((r.doc_id, bytes(r.kept), tuple((x.start, x.end) for x in r.removed)) for r in found) == want
    assert any(r for _, r in expected(texts, length))


def test_no_rows(spark):
    assert drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
