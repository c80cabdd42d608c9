"""Benchmark text in documents, found with one Aho-Corasick automaton.

Every window of ``WINDOW`` consecutive words of a normalised test item is a pattern. Each document is normalised and
scanned once; what is found is mapped back to its place in the original text.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 10
# Benchmark text that one automaton takes. A larger benchmark is scanned for in several passes.
AUTOMATON_BYTES = 16 << 20

# A-Z become a-z, and every other ASCII character but digits and a-z parts words.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def padded(words: list[bytes]) -> str:
    """Words with a space on both sides. Bytes become characters one by one, which the automaton needs."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def automaton_of(items: list[tuple], window: int):
    """Windows of all items; each pattern keeps its words and the numbers of the items that have it."""
    patterns: dict[str, tuple[int, set]] = {}
    for number, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            patterns.setdefault(padded(part), (len(part), set()))[1].add(number)
    found = ahocorasick.Automaton()
    for pattern, (size, numbers) in patterns.items():
        found.add_word(pattern, (len(pattern), size, numbers))
    found.make_automaton()
    return found if patterns else None


def _scanned(docs: DataFrame, items: list[tuple], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(shared.value, window)
        for batch in batches:
            counts, hits, spans, items_found = [], [], [], []
            for value in batch.column("text"):
                text = value.as_py()
                words = normal_words(text)
                counts.append(len(words))
                line = padded(words)
                ranges, numbers = [], set()
                for end, (length, size, own) in automaton.iter(line) if automaton and words else ():
                    ranges.append((end - length + 1, size))
                    numbers |= own
                hit = []
                if ranges:
                    # The n-th word follows the n-th space.
                    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                    marked = np.zeros(len(words) + 1, np.int64)
                    for at, size in set(ranges):
                        first = int(np.searchsorted(spaces, at))
                        marked[first] += 1
                        marked[first + size] -= 1
                    hit = np.flatnonzero(np.cumsum(marked[:-1]) > 0).tolist()
                    places = [m.span() for m in WORD.finditer(text)]
                    spans.append([{"start": places[i][0], "end": places[i][1]} for i in hit])
                else:
                    spans.append([])
                hits.append(hit)
                items_found.append(sorted(numbers))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(items_found, pa.list_(pa.int64()))],
                names=[*(c for c in batch.schema.names if c != "text"), "n_words", "hit_words", "hit_spans", "items"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(scan, f"{kept}, n_words long, hit_words array<int>, hit_spans array<struct<start:int,end:int>>, items array<long>")


def _items(benchmark: DataFrame, item_id: str, item_text: str) -> tuple[DataFrame, int]:
    """Distinct items, and how many automata they take."""
    items = benchmark.select(F.col(item_id).cast("long").alias("number"), F.col(item_text).alias("text")).where("text is not null").distinct()
    return items, (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // AUTOMATON_BYTES + 1


def _chosen(items: DataFrame, passes: int, i: int) -> list[tuple]:
    """Items of pass ``i``: about ``AUTOMATON_BYTES`` of text."""
    chosen = items.where(F.pmod(F.xxhash64("number", "text"), F.lit(passes)) == i).collect()
    return [(-1 if r.number is None else r.number, r.text) for r in chosen]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Finds the words of each document that lie in ``window`` consecutive words of a benchmark item.

    Returns (``id``, n_words, hit_words: numbers of the words hit, hit_spans: their code points in the text, items: ids
    of the items found) for each row. Words are letters and digits in lower case; characters beyond ASCII count as
    letters. An item with fewer words is one window. Null texts have no words, items without an id are searched for but
    not listed, and further columns are ignored.
    """
    rows = docs.select(F.col(id).alias("id"), F.xxhash64(id, text).alias("_a"), F.xxhash64(text).alias("_b"), F.col(text).alias("text"))
    items, passes = _items(benchmark, item_id, item_text)

    def part(i: int) -> DataFrame:
        return _scanned(rows, _chosen(items, passes, i), window)

    found = part(0)
    if passes > 1:
        for i in range(1, passes):
            found = found.unionByName(part(i))
        # Equal rows are found together; each copy gets its row again.
        every = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))
        found = found.groupBy("id", "_a", "_b", "n_words").agg(
            *(every(c).alias(c) for c in ("hit_words", "hit_spans", "items")), (F.count("*") / passes).cast("int").alias("copies")
        ).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return found.select(F.col("id").alias(id), "n_words", "hit_words", "hit_spans", F.array_remove("items", F.lit(-1).cast("long")).alias("items"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                           window: int = WINDOW) -> DataFrame:
    """Rows of ``docs``, with all columns, that have no ``window`` words in a row of a benchmark item."""
    items, passes = _items(benchmark, item_id, item_text)
    spark, at = docs.sparkSession, docs.columns.index(text)

    def clean(shared):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = automaton_of(shared.value, window)
            for batch in batches:
                lines = (padded(normal_words(x.as_py())) for x in batch.column(at))
                yield batch.filter(pa.array([not automaton or next(automaton.iter(line), None) is None for line in lines], pa.bool_()))

        return keep

    for i in range(passes):
        docs = docs.mapInArrow(clean(spark.sparkContext.broadcast(_chosen(items, passes, i))), docs.schema)
    return docs


def benchmark_contamination(spark, sf_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark items, and which items."""
    found = benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
