"""Row filters, projections and sampling. None of these shuffles except ``sample_rows`` and ``assign_shards``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediascope.functions import text as T


def drop_missing(df: DataFrame, cols: list[str], empty: bool = False) -> DataFrame:
    """Drop rows with a null in ``cols``; with ``empty=True`` also empty strings."""
    out = df.dropna(subset=cols)
    if empty:
        for c in cols:
            out = out.where(F.col(c) != "")
    return out


def length_band(df: DataFrame, col: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Keep rows whose text length in code points lies in ``[lo, hi]``; ``None`` leaves a side open."""
    n = F.char_length(col)
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond = cond & (n >= lo)
    if hi is not None:
        cond = cond & (n <= hi)
    return df.where(cond)


def with_long_word(df: DataFrame, col: str, n: int = 5) -> DataFrame:
    """Keep rows having a space-separated token longer than ``n`` characters."""
    return df.where(T.has_long_word(col, n))


def relevant(df: DataFrame, col: str, terms: list[str], ignore_case: bool = True) -> DataFrame:
    """Keep rows whose text contains any of ``terms``."""
    return df.where(F.col(col).isNotNull() & T.mentions_any(col, terms, ignore_case))


def drop_outliers(df: DataFrame, topic: str = "topic", label: str | None = None) -> DataFrame:
    """Remove the outlier topic ``-1`` and, if given, the ``no_class`` label; nulls stay."""
    out = df.where(~F.col(topic).eqNullSafe(-1))
    if label:
        out = out.where(~F.col(label).eqNullSafe("no_class"))
    return out


def filter_members(df: DataFrame, col: str, values, keep: bool = True) -> DataFrame:
    """Allow (``keep=True``) or deny list; ``values`` is a list or a one-column DataFrame."""
    if isinstance(values, DataFrame):
        other = values.select(F.col(values.columns[0]).alias(col))
        return df.join(other, col, "left_semi" if keep else "left_anti")
    cond = F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    return df.where(cond if keep else ~cond)


def slice_posts(
    df: DataFrame,
    country: str | None = None,
    state: str | None = None,
    topics=None,
    start=None,
    end=None,
    date_col: str = "date",
    topic_col: str = "cluster",
) -> DataFrame:
    """The dashboard filter: optional place, topic set and inclusive period; ``None`` means no filter."""
    cond: Column = F.lit(True)
    if country is not None:
        cond = cond & (F.col("country") == country)
    if state is not None:
        cond = cond & (F.col("state") == state)
    if topics is not None:
        cond = cond & F.col(topic_col).isin(list(topics))
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end).cast("date"))
    return df.where(cond)


def _seeded_hash(key_cols: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])


def first_n(df: DataFrame, order: list[str], n: int, partitions: int | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (ascending), exactly, without funnelling rows through one task.

    Rows are range-partitioned on ``order`` and sorted inside each partition;
    a table of partition sizes (one row per partition) gives every partition
    its global offset, and a row is kept when its offset plus its position is
    below ``n``. Rows equal on every ``order`` column are interchangeable.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.spark_partition_id().cast("bigint") * F.lit(1 << 33)
    ).persist()
    sizes = numbered.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    kept = numbered.join(F.broadcast(offsets), "_pid").where(F.col("_off") + F.col("_local") < n)
    return kept.drop("_pid", "_local", "_off")


def sample_rows(df: DataFrame, n: int, seed: int, slack: float = 0.2) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, chosen uniformly by a seeded hash of every column.

    Each row gets a pseudo-random 64-bit priority; the ``n`` smallest win.
    Priorities are uniform, so a threshold at ``(1 + slack) * n / rows`` of
    the range keeps slightly more than ``n`` candidates (widened until it
    does); only the candidates are range-partitioned to cut exactly ``n``.
    Nothing is sorted globally and nothing passes through the driver.
    """
    cols = df.columns
    prio = df.withColumn("_prio", _seeded_hash(cols, seed)).withColumn(
        "_tie", F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in cols])
    )
    total = df.count()
    if total <= n:
        return df
    span = float(2 ** 64)
    frac = min(1.0, (1.0 + slack) * n / total + 16.0 / total)
    while True:
        limit = -(2 ** 63) + span * frac
        cand = prio.where(F.col("_prio") <= F.lit(int(min(limit, 2 ** 63 - 1))).cast("bigint")) if frac < 1.0 else prio
        if frac >= 1.0 or cand.count() >= n:
            break
        frac = min(1.0, frac * 2)
    return first_n(cand, ["_prio", "_tie", *cols], n).drop("_prio", "_tie")


def assign_shards(df: DataFrame, k: int, seed: int, key_cols: list[str] | None = None) -> DataFrame:
    """Give every row one shard in ``0..k-1``; shard sizes differ by at most one.

    Rows are hash-partitioned on a seeded hash (a deterministic shuffle), then
    numbered inside each partition in hash order without another shuffle. A tiny table of partition
    sizes (one row per partition, so its size is bounded by the partition
    count) gives each partition its global offset, and rows are dealt round
    robin by global number. No step collects rows or runs a global window.
    """
    key_cols = key_cols or df.columns
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_h", _seeded_hash(key_cols, seed)).withColumn(
        "_h2", F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in key_cols])
    )
    spread = keyed.repartition(parts, "_h").withColumn("_pid", F.spark_partition_id())
    numbered = spread.sortWithinPartitions("_h", "_h2", *key_cols).withColumn(
        "_local", F.monotonically_increasing_id() - F.col("_pid").cast("bigint") * F.lit(1 << 33)
    )
    sizes = spread.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_off")
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn("shard", ((F.col("_off") + F.col("_local")) % k).cast("int")).drop(
        "_h", "_h2", "_pid", "_local", "_off"
    )


def head(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows by ``order`` (for example ingest sequence), exactly and without a driver-side top-n."""
    return first_n(df, order, n)


def ordered(df: DataFrame, keys: list[str], for_storage: bool = False) -> DataFrame:
    """Rows ordered by ``keys``: a global sort, or with ``for_storage`` a sort inside each partition only.

    Storage order only needs each output file sorted (for min/max statistics
    and compression), which avoids the range shuffle of a global sort.
    """
    return df.sortWithinPartitions(*keys) if for_storage else df.orderBy(*keys)
