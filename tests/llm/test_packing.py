import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.texts import mixed_texts
from tokenizers import Tokenizer

from mediascope.llm.packing import pack_documents, plan_sequences, token_bytes

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def filled(counts, capacity):
    """Checks a plan in full; returns its number of sequences."""
    placements, used = plan_sequences(counts, capacity)
    slots, content = Counter(), defaultdict(list)
    for p in sorted(placements):
        assert p.first_slot == slots[p.length]
        slots[p.length] += p.sequences * p.each
        for i in range(p.sequences):
            content[p.sequence + i] += [(p.offset + k * p.length, p.length) for k in range(p.each)]
    assert slots == Counter({k: n for k, n in counts.items() if n})
    assert sorted(content) == list(range(used))
    for pieces in content.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return used


def fewest(sizes, capacity):
    """The best number of sequences, by trying every packing."""
    best = len(sizes)

    def go(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for room in {b for b in bins if b >= sizes[i]}:
            rest = list(bins)
            rest.remove(room)
            go(i + 1, [*rest, room - sizes[i]])
        go(i + 1, [*bins, capacity - sizes[i]])

    go(0, [])
    return best


def test_plans_are_right_and_close_to_the_best():
    rng = random.Random(4)
    extra = 0
    for _ in range(150):
        sizes = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 9))), reverse=True)
        extra += filled(Counter(sizes), 20) - fewest(sizes, 20)
    assert extra <= 3


@pytest.mark.parametrize("low, high", [(1, 4096), (1, 900), (1400, 4000), (2048, 2048)])
def test_large_counts_take_few_placements(low, high):
    rng = random.Random(low)
    counts = Counter(rng.randint(low, high) for _ in range(20_000))
    used = filled(counts, 4096)
    assert len(plan_sequences({k: n * 1000 for k, n in counts.items()})[0]) < 60_000
    if high < 1000:
        assert used <= sum(k * n for k, n in counts.items()) // 4096 + 2


def test_words_coded_once_equal_whole_texts(data_root):
    import pyarrow.parquet as pq

    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = pq.read_table(f"{data_root}/sf0.001/documents.parquet").column("text").to_pylist()
    texts += ["", None, " a b  c d\x1ce ", "é ́x I'LL don't", "ΟΔΟΣ Σ ΣΑΣ", "<|endoftext|> x<|startoftext|>y"]
    whole = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert list(token_bytes(pa.array(texts), tokenizer, {})) == whole


def test_documents_come_back_from_their_sequences(spark):
    texts = [*mixed_texts(9), "long words " * 4000]
    rows = [(None if i == 3 else i // 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, piece int").repartition(6)
    found = pack_documents(docs, VOCABULARY, capacity=300, with_ids=True).collect()
    places, whole = defaultdict(list), Counter()
    for r in found:
        assert len(r.ids) == 4 * r.length <= 1200 and zlib.crc32(r.ids) == r.ids_crc32 and r.start == 300 * r.piece
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        ends = list(itertools.accumulate((n for _, n in sorted(pieces)), initial=0))
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 300
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, t in rows:
        whole[i] += len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
    got = Counter()
    for r in found:
        got[r.doc_id] += r.length
    assert got == whole


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).collect() == []
