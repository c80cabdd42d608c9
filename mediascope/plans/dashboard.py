"""Dashboard tables: enriched chat messages, the shared cross-source table and its queries.

These jobs start from posts that already carry a ``topic`` (from a fitted topic
model, see ``mediascope.operators.topics``); they attach names, places and
calendar keys, and answer the dashboard's filters and trend views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediascope.functions import dates as D
from mediascope.functions import scores as S
from mediascope.operators import aggregates as A
from mediascope.operators import filters as FL
from mediascope.operators import lookups as L
from mediascope.operators import ranking as R
from mediascope.plans.common import write_stage


def enrich_messages(scored: DataFrame, labels: DataFrame, regions: DataFrame, output: str | None = None) -> DataFrame:
    """Scored chat messages with keys, topic names, region, ISO week and reaction totals; outliers dropped.

    ``region`` is the chat's state (``general`` read as ``all Cantons``), null
    for national or unmapped chats. A topic named twice fails the job.
    """
    kept = FL.drop_outliers(scored.where(F.col("message_datetime").isNotNull()), "topic")
    named = L.label_topics(kept, labels, source="telegram")
    placed = L.attach_region(named, regions.select("chat", "country", "state"))
    out = (
        L.message_keys(placed)
        .withColumn("region", F.col("state"))
        .withColumn("iso_year", D.iso_year("message_datetime").cast("int"))
        .withColumn("iso_week", D.iso_week("message_datetime").cast("int"))
        .withColumn("reaction_count", S.reaction_count("message_reactions"))
        .select("chat", "message_id", "message_sender", "message_datetime", "topic", "topic_name", "unique_id",
                "reply_key", "region", "iso_year", "iso_week", "reaction_count")
    )
    return write_stage(out, output, name="enrich_messages")


def reaction_extremes(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` least and most reacted-to messages per ``(region, topic)``, the translation subset."""
    base = enriched.where(F.col("region").isNotNull()).select("region", "topic", "chat", "message_id", "reaction_count")
    return R.extremes_per_group(base, ["region", "topic"], "reaction_count", ["chat", "message_id"], k)


def refugee_query_country(query) -> F.Column:
    """Country code carried by a search query name such as ``refugees_ch_de``; null otherwise."""
    code = F.regexp_extract(query, r"^refugees_([A-Za-z]{2})(?:_|$)", 1)
    return F.when(code != "", F.upper(code))


def _named(df: DataFrame, labels: DataFrame, source: str) -> DataFrame:
    lk = labels.where(F.col("source") == source).select("topic", F.col("topic_name").alias("cluster"))
    return df.join(L.bounded_broadcast(lk), "topic", "left")


def dashboard_table(chats: DataFrame, tweets: DataFrame, news: DataFrame, regions: DataFrame, labels: DataFrame,
                    output: str | None = None) -> DataFrame:
    """The dashboard's shared table ``(source, country, state, date, text, cluster)``.

    Inputs carry a ``topic``: ``chats`` are current chat messages, ``tweets``
    flat tweets, ``news`` the merged news index. News from Austria is left out.
    Outliers (topic -1 or name ``no_class``) are dropped; an unnamed topic
    keeps a null cluster.
    """
    c = L.attach_region(
        chats.where(F.col("message_text").isNotNull() & F.col("message_datetime").isNotNull()), regions
    ).select(F.lit("telegram").alias("source"), "country", "state", D.utc_date("message_datetime").alias("date"),
             F.col("message_text").alias("text"), "topic")
    t = tweets.where(F.col("text").isNotNull() & F.col("created_at").isNotNull()).select(
        F.lit("twitter").alias("source"), refugee_query_country(F.col("query")).alias("country"),
        F.lit(None).cast("string").alias("state"), D.utc_date("created_at").alias("date"), "text", "topic")
    n = news.where(F.col("pub_date").isNotNull() & ~F.col("alpha2_code").eqNullSafe("AT")).select(
        F.lit("news").alias("source"), F.col("alpha2_code").alias("country"), F.lit(None).cast("string").alias("state"),
        F.col("pub_date").alias("date"), F.col("title").alias("text"), "topic")
    parts = [_named(c, labels, "telegram"), _named(t, labels, "twitter"), _named(n, labels, "news")]
    table = R.union_sources(*parts)
    out = FL.drop_outliers(table, "topic", "cluster").select("source", "country", "state", "date", "text", "cluster")
    return write_stage(out, output, name="dashboard_table")


def dashboard_facets(table: DataFrame) -> DataFrame:
    """Filter choices per source: sorted regions and topic names, first and last date."""
    f = A.facets(table, "source", {"countries": "country", "states": "state", "clusters": "cluster"}, "date")
    return f.select("source", "countries", "states", "clusters", "first_date", "last_date")


def cross_source_trend(table: DataFrame, country: str | None, state: str | None, start, end,
                       topics_by_source: dict | None = None) -> DataFrame:
    """Daily rows per ``(source, cluster)`` under one place and date filter and a topic set per source."""
    sliced = FL.slice_posts(table, country, state, None, start, end)
    if topics_by_source:
        cond = F.lit(False)
        for src in ("telegram", "twitter", "news"):
            topics = topics_by_source.get(src)
            cond = cond | ((F.col("source") == src) & (F.lit(True) if topics is None else F.col("cluster").isin(list(topics))))
        sliced = sliced.where(cond)
    return sliced.groupBy("source", "cluster", "date").agg(F.count("*").alias("occurence_count"))


def dashboard_slice(table: DataFrame, source: str, country: str | None, state: str | None, clusters, start, end) -> DataFrame:
    """The table view: rows of one source under the dashboard's filters, repeats kept."""
    rows = table.where(F.col("source") == source)
    return FL.slice_posts(rows, country, state, clusters, start, end).select("country", "state", "date", "text", "cluster")
