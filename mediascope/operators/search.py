"""Keyword search and hit counts over post text.

A query is a list of groups; a post matches when every group has a matching
term. Terms are whole tokens (words or hashtags) or phrases of consecutive
tokens, ignoring case. Tokens are joined into one space-padded string, so a
term test is a single ``contains`` on that string inside generated code: no
explode, no join, no shuffle until the final count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediascope.functions import dates as D
from mediascope.functions import text as T


def _normalise_term(term: str) -> str:
    """A term as the space-joined tokens it splits into, lower case."""
    import re

    return " ".join(p for p in re.split(r"[^\w#]+", term.lower()) if p)


def padded_tokens(text) -> Column:
    return F.concat(F.lit(" "), F.array_join(T.search_tokens(text), " "), F.lit(" "))


def group_match(padded: Column, group: list[str]) -> Column:
    cond = F.lit(False)
    for term in group:
        cond = cond | padded.contains(" " + _normalise_term(term) + " ")
    return cond


def query_match(padded: Column, groups: list[list[str]]) -> Column:
    cond = F.lit(True)
    for g in groups:
        cond = cond & group_match(padded, g)
    return cond


def keyword_search(
    df: DataFrame,
    text: str,
    groups: list[list[str]],
    ts: str | None = None,
    start=None,
    end=None,
    id_col: str | None = None,
    id_range: tuple = (None, None),
) -> DataFrame:
    """Rows matching every group, with ``start <= ts < end`` and ``lo <= id <= hi`` when given."""
    cond = query_match(padded_tokens(text), groups)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(ts) < F.lit(end).cast("timestamp"))
    lo, hi = id_range
    if lo is not None:
        cond = cond & (F.col(id_col) >= lo)
    if hi is not None:
        cond = cond & (F.col(id_col) <= hi)
    return df.where(F.col(text).isNotNull() & cond)


def match_counts(df: DataFrame, text: str, ts: str, queries: dict[str, list[list[str]]], granularity: str = "day") -> DataFrame:
    """Matching rows per query and UTC bucket; buckets without hits have no row.

    Each row yields the names of the queries it matches (at most one entry per
    query), which are exploded and counted with a partial aggregate.
    """
    padded = padded_tokens(text)
    names = F.array(*[F.when(query_match(padded, g), F.lit(q)) for q, g in queries.items()])
    hits = df.where(F.col(ts).isNotNull() & F.col(text).isNotNull()).select(
        F.explode(F.filter(names, lambda n: n.isNotNull())).alias("query"), D.bucket_start(ts, granularity).alias("bucket_start")
    )
    return hits.groupBy("query", "bucket_start").agg(F.count("*").alias("tweet_count"))
