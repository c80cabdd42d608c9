"""Packing of tokenised documents into as few training sequences as possible.

How pieces are packed depends on their lengths only, and there are no more lengths than a sequence has tokens. So the
plan is made from a count for each length, whatever the size of the corpus:

1. Martello-Toth dominance: a piece whose best partner is provable (one that fills the sequence, or the largest that
   fits where no two pieces would) is fixed with it for good. Each round shrinks the instance.
2. Best-fit decreasing packs what remains, all pieces of one length at a time.

Every piece gets a number among those of its length, which its place in the plan follows from.
"""

from __future__ import annotations

import bisect
import hashlib
import os
import sys
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediascope.llm import codes
from mediascope.operators.inference import load_once
from mediascope.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 4096
END = 1
# Words whose tokens a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
# Text whose words are looked up together.
TEXT_BYTES = 2 << 20


class Placement(NamedTuple):
    """Pieces ``first_slot`` on of one length: ``each`` side by side from ``offset`` on in each of ``sequences``."""

    length: int
    first_slot: int
    sequence: int
    sequences: int
    each: int
    offset: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = Counter({k: n for k, n in counts.items() if n})
        self.slots: Counter = Counter()
        self.capacity, self.used, self.placements = capacity, 0, []

    def place(self, length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        self.placements.append(Placement(length, self.slots[length], sequence, sequences, each, offset))
        self.slots[length] += sequences * each
        self.left[length] -= sequences * each
        if not self.left[length]:
            del self.left[length]

    def fix(self, pieces: tuple[int, ...], times: int) -> None:
        offset = 0
        for length in pieces:
            self.place(length, self.used, times, 1, offset)
            offset += length
        self.used += times

    def reduce(self) -> None:
        """Fixes dominating sets until none is left. What is proved for one piece holds for all of its length, as
        removing pieces never makes room for more."""
        changed = True
        while changed and self.left:
            changed = False
            for length in sorted(self.left, reverse=True):
                while own := self.left[length]:
                    room = self.capacity - length
                    lengths = sorted(self.left)
                    others = [k for k in lengths[:3] for _ in range(min(3, self.left[k] - (k == length)))]
                    if not others or others[0] > room:
                        self.fix((length,), own)
                        changed = True
                        continue
                    largest = bisect.bisect_right(lengths, room) - 1
                    if lengths[largest] == length and own == 1:
                        largest -= 1
                    partner = lengths[largest]
                    if partner < room and len(others) > 1 and others[0] + others[1] <= room:
                        break
                    self.fix((length, partner), own // 2 if partner == length else min(own, self.left[partner]))
                    changed = True

    def best_fit(self) -> None:
        """Each piece, longest first, goes where it leaves least room. Sequences with the same room are kept together."""
        rooms: list[int] = []
        by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)

        def add(room: int, first: int, sequences: int) -> None:
            if room and sequences:
                if not by_room[room]:
                    bisect.insort(rooms, room)
                by_room[room].append((first, sequences))

        for length in sorted(self.left, reverse=True):
            while own := self.left[length]:
                at = bisect.bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    first, sequences = by_room[room].pop()
                    if not by_room[room]:
                        rooms.pop(at)
                else:
                    room, first = self.capacity, self.used
                    sequences = max(1, own // (room // length))
                    self.used += sequences
                each = min(own, room // length)
                taken = min(sequences, own // each)
                self.place(length, first, taken, each, self.capacity - room)
                add(room - each * length, first, taken)
                add(room, first + taken, sequences - taken)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Placement], int]:
    """Where the pieces of each length go, and how many sequences they take. No length may exceed ``capacity``."""
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.placements, plan.used


def token_bytes(texts: pa.Array, tokenizer, known: dict[str, bytes]) -> Iterator[bytes]:
    """Token ids of each text as little-endian 32-bit numbers. White space parts tokens, so words are coded once."""
    words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    if len(known) > REMEMBERED:
        known.clear()
    new = [word for word in distinct if word not in known]
    for word, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
        known[word] = array("I", found.ids).tobytes()
    ids = [known[word] for word in distinct]
    size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    begin, word = np.cumsum(size) - size, coded.indices.to_numpy()
    # Each word's ids are copied from where they begin among those of all distinct words.
    end = np.concatenate(([0], np.cumsum(size[word])))
    line = np.frombuffer(b"".join(ids), "<u4")[np.repeat(begin[word] - end[:-1], size[word]) + np.arange(end[-1])]
    first = end[words.offsets.to_numpy() - words.offsets[0].as_py()]
    for start, stop in zip(first, first[1:]):
        yield line[start:stop].tobytes()


def pack_documents(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                   with_ids: bool = False) -> DataFrame:
    """Cuts documents into pieces of at most ``capacity`` tokens and gives each a place in a training sequence.

    Returns (``id``, piece, start, length, ids_crc32, sequence_id, offset) for each piece, and its token ids as ``ids``
    if asked for. A document is its text's tokens and the end token; a null text has the end token only. Only longer
    documents are cut. Pieces lie in a sequence without gaps. Equal rows are packed one by one; further columns are
    ignored. The tokenizer must part tokens at white space.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        text_of_file = file.read()
    vocabulary, version = spark.sparkContext.broadcast(text_of_file), hashlib.sha256(text_of_file.encode()).hexdigest()
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    end = np.array([END], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task for each core already; further threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        # A worker keeps the tokenizer and the words it knows from task to task.
        tokenizer, known = load_once(lambda: (Tokenizer.from_str(vocabulary.value), {}), f"packing {version}")
        seen = Counter()
        part = TaskContext.get().partitionId()
        for whole in batches:
            for at, _, ends in codes.text_slices(whole.column("text"), TEXT_BYTES):
                batch = whole.slice(at, len(ends) - 1)
                rows, columns = [], []
                for row, coded in enumerate(token_bytes(batch.column("text"), tokenizer, known)):
                    coded += end
                    for piece, start in enumerate(range(0, len(coded), 4 * capacity)):
                        own = coded[start : start + 4 * capacity]
                        length = len(own) // 4
                        rows.append(row)
                        columns.append((piece, start // 4, length, zlib.crc32(own), part, seen[length], own if with_ids else None))
                        seen[length] += 1
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int32())), *(pa.array(c, k) for c, k in zip(zip(*columns), kinds))],
                    names=["id", "piece", "start", "length", "ids_crc32", "part", "number", "ids"])

    kind = docs.schema["id"].dataType.simpleString()
    cut = docs.mapInArrow(pieces, f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, number long, ids binary").checkpoint()

    # Pieces are numbered within their task; the numbers go on from task to task.
    counts = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    placements, _ = plan_sequences({r.length: r.n for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}, capacity)
    # A few rows for each length that occurs, so its size is bounded by the capacity.
    plan = spark.sparkContext.broadcast(np.array(sorted(placements), np.int64).reshape(-1, 6))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, slot = batch.column("length").to_numpy(), batch.column("slot").to_numpy()
            row = table[np.searchsorted(keys, (length << 48) + slot, side="right") - 1]
            behind, beside = np.divmod(slot - row[:, 1], row[:, 4])
            arrays = [*(batch.column(c) for c in kept), pa.array(row[:, 2] + behind), pa.array(row[:, 5] + beside * length)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, "sequence_id", "offset"])

    kept = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    placed = cut.join(bases, ["length", "part"]).withColumn("slot", F.col("base") + F.col("number")).select(*kept, "slot")
    return placed.mapInArrow(
        place, f"id {kind}, piece int, start long, length long, ids_crc32 long{', ids binary' * with_ids}, sequence_id long, offset long"
    ).withColumnRenamed("id", id)


def packed_sequences(spark, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with the vocabulary in the folder TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
