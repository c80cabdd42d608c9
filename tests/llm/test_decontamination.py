import random
import re
from collections import Counter

import pytest
from tests.llm.texts import mixed_texts, words

from mediascope.llm import decontamination
from mediascope.llm.decontamination import benchmark_hits, without_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(t):
    return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def expected(rows, items, window):
    windows = {}
    for i, t in items:
        w = WORD.findall(lower(t))
        for k in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[k : k + window]), set()).add(i)
    out = Counter()
    for i, t in rows:
        found = list(WORD.finditer(lower(t)))
        w, hit, ids = [m[0] for m in found], set(), set()
        for part, own in windows.items():
            for k in range(len(w) - len(part) + 1):
                if tuple(w[k : k + len(part)]) == part:
                    hit.update(range(k, k + len(part)))
                    ids |= own
        out[i, len(w), tuple(sorted(hit)), tuple(found[k].span() for k in sorted(hit)), tuple(sorted(ids - {None}))] += 1
    return out


@pytest.mark.parametrize("limit", [1 << 20, 700])
def test_hits_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", limit)
    rng = random.Random(2)
    items = [(i, words(rng, 25)) for i in range(12)] + [(20, "Zwölf Köche"), (21, None), (22, "?!"), (None, "lost item"), (3, "second text of three")]
    items += [(30, items[0][1] + " tail"), (0, items[0][1])]
    texts = mixed_texts(7, 20)
    texts += ["Start-" + items[k][1].upper().replace(" ", "--")[9:120] + ", end" for k in range(8)]
    texts += ["die zwölf KÖCHE; zwölf köche", "a lost, item", items[4][1] * 3, items[5][1], items[5][1]]
    rows = [(None if i == 3 else i // 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, items int")
    found = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = Counter((r.doc_id, r.n_words, tuple(r.hit_words), tuple((x.start, x.end) for x in r.hit_spans), tuple(r["items"])) for r in found)
    assert got == expected(rows, items, 10)
    clean = without_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter((r.doc_id, r.text, r["items"]) for r in clean) == Counter((*r, 1) for r in rows if not list(expected([r], items, 10))[0][2])


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a text")], "doc_id long, item_id long, text string")
    assert benchmark_hits(none, some).collect() == []
    assert benchmark_hits(some, none).first()["items"] == []
