"""Short codes for vectors: each of several parts of a vector becomes the number of its nearest codebook entry.

Vectors are rounded down to integers first. Few distinct integers occur in a dimension, so a task lists them, tabulates
their squared differences to all entries once, and gets the distances of a part by looking up and adding table rows. All
arithmetic is on whole numbers: the result doesn't depend on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediascope.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE = 1024
# Rows whose distances to all entries are held at once.
BLOCK = 512
# Squared distances of larger integers could leave 64 bits.
LARGEST = 1 << 26


def whole(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """(which rows have ``dims`` finite components, these rows as integers)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    good = size == dims
    values = column.filter(pa.array(good)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    good[good] = finite
    values = np.floor(SCALE * values[finite])
    if values.size and np.abs(values).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} in size can't be coded")
    return good, values.astype(np.int64)


def nearest(rows: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entries, squared distances) of the nearest entry of each part, both rows by parts; of equal distances the lower entry.

    ``books`` has the entries by part, entry and place within the part.
    """
    parts, entries, width = books.shape
    if not len(rows):
        return np.empty((0, parts), np.int64), np.empty((0, parts), np.int64)
    reach = int(max(rows.max(), books.max()) - min(rows.min(), books.min()))
    kind = np.int32 if reach * reach * width < 1 << 31 else np.int64
    codes = np.empty(rows.shape, np.int32)
    tables = []
    for i in range(rows.shape[1]):
        values, codes[:, i] = np.unique(rows[:, i], return_inverse=True)
        tables.append(((values[:, None] - books[i // width, :, i % width]) ** 2).astype(kind))
    entry, distance = np.empty((len(rows), parts), np.int64), np.empty((len(rows), parts), np.int64)
    for at in range(0, len(rows), BLOCK):
        some = slice(at, at + BLOCK)
        for part in range(parts):
            total = tables[part * width][codes[some, part * width]]
            for i in range(part * width + 1, (part + 1) * width):
                total += tables[i][codes[some, i]]
            entry[some, part] = total.argmin(axis=1)
            distance[some, part] = total.min(axis=1)
    return entry, distance


def fit_codebooks(vectors: DataFrame, id: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks by part, entry and place: started from the vectors with the smallest ids, then moved to the mean of their
    parts, rounded down, in each round. An entry without parts stays."""
    size, finite = F.size(vector), F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    first = vectors.where((size > 0) & finite).select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    order = [F.col("id").asc_nulls_last(), "v"]
    start = first.orderBy(*order).limit(1).collect()
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    dims = len(start[0].v)
    if dims % parts:
        raise ValueError(f"vectors of {dims} components have no {parts} equal parts")
    start = first.where(F.size("v") == dims).orderBy(*order).limit(entries).collect()
    width = dims // parts
    _, rows = whole(pa.array([r.v for r in start]), dims)
    books = np.ascontiguousarray(rows.reshape(len(rows), parts, width).transpose(1, 0, 2))

    def sums_with(books: np.ndarray):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros((books.shape[0] * books.shape[1], width), np.int64), np.zeros(books.shape[0] * books.shape[1], np.int64)
            for batch in batches:
                _, rows = whole(batch.column(0), dims)
                entry, _ = nearest(rows, books)
                for part in range(parts):
                    slot = entry[:, part] + part * books.shape[1]
                    count += np.bincount(slot, minlength=len(count))
                    for i in range(width):
                        # These sums of a batch stay far below 2^53, so they are exact.
                        total[:, i] += np.bincount(slot, rows[:, part * width + i], len(count)).astype(np.int64)
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], names=["slot", "n", "total"])

        return sums

    column = vectors.select(vector)
    for _ in range(rounds):
        found = column.mapInArrow(sums_with(books), "slot long, n long, total array<long>")
        means = found.groupBy("slot").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")).collect()
        books = books.copy()
        for row in means:
            books[divmod(row.slot, books.shape[1])] = [x // row.n for x in row.total]
    return books


def encode(vectors: DataFrame, books: np.ndarray, vector: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of each vector with its code, two hexadecimal digits a part, and its error: the squared distances, summed."""
    parts, _, width = books.shape
    digits = np.array([f"{i:02x}" for i in range(256)])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, rows = whole(batch.column(len(keep)), parts * width)
            entry, distance = nearest(rows, books)
            text = ["".join(x) for x in digits[entry]]
            held = [c.filter(pa.array(good)) for c in batch.columns[: len(keep)]]
            yield pa.RecordBatch.from_arrays([*held, pa.array(text, pa.string()), pa.array(distance.sum(axis=1))], names=[*keep, "code", "error"])

    chosen = vectors.select(*keep, vector)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    if not books.size:
        return chosen.limit(0).select(*keep, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    return chosen.mapInArrow(code, f"{fields}, code string, error long")


def compress_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 4, entries: int = 256,
                     rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """(rows, codebooks): ``id``, ``label``, code, error and label_error (errors of all rows with the same label) of each vector.

    Vectors that are null, empty, or hold null or non-finite components are left out, and so are those of another length than
    the one with the smallest id. Ids may repeat or be null, which comes last; null labels count as one label. Other columns
    are ignored. An empty table gives no rows and codebooks without entries.
    """
    checkpoint_dir(vectors.sparkSession)
    books = fit_codebooks(vectors, id, vector, parts, entries, rounds)
    coded = encode(vectors, books, vector, [id, label]).checkpoint()
    sums = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col(label).eqNullSafe(F.col("_label"))).drop("_label"), books


def coded_embeddings(spark, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with the digest of the codebooks."""
    rows, books = compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
