"""Reading the landed input tables.

A data folder holds one Parquet table per input (``messages.parquet``,
``tweet_pages.parquet`` and so on). ``Tables`` binds a session to such a folder
and hands out lazily scanned DataFrames with declared schemas; Catalyst then
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediascope.schemas import DDL, schema


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``{base_dir}/{name}.parquet`` with its declared schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if name in DDL:
        return spark.read.schema(schema(name)).parquet(path)
    return spark.read.parquet(path)


class Tables:
    """Named input tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def read_posts_csv(spark: SparkSession, path: str, ddl: str, header: bool = True) -> DataFrame:
    """CSV exports whose quoted text spans several lines."""
    return (
        spark.read.schema(ddl)
        .option("header", header)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str, comment: str | None = None) -> DataFrame:
    """One row per line, right-stripped; lines starting with ``comment`` are skipped."""
    df = spark.read.text(path).select(F.regexp_replace("value", r"(?U)[\s\x1c-\x1f]+$", "").alias("line"))
    if comment:
        df = df.where(~F.col("line").startswith(comment))
    return df


def read_articles(spark: SparkSession, directory: str, glob: str = "*.txt", recursive: bool = False) -> DataFrame:
    """One row per article file: key from the file name, text if it is valid UTF-8.

    Files are listed and read by the executors (``binaryFile``), so a folder of
    millions of articles never passes through the driver. A file that is not
    valid UTF-8 is kept with a null text so callers can count it.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", recursive)
        .load(directory)
    )
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    decoded = F.reflect("java.net.URLDecoder", "decode", F.regexp_replace(name, r"\+", "%2B"), F.lit("UTF-8"))
    return raw.select(
        decoded.alias("article_key"),
        F.when(F.expr("is_valid_utf8(content)"), F.expr("cast(content as string)")).alias("text"),
        F.regexp_extract(decoded, r"_([A-Za-z]{2})_[A-Za-z]+\.[^.]+$", 1).alias("country"),
    )


def read_lookup_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object file of ``key: value`` pairs as ``(rank, key, value)``, keeping key order."""
    text = spark.read.option("wholetext", True).text(path)
    entries = F.from_json("value", "map<string,string>")
    return text.select(F.posexplode(entries).alias("rank", "key", "value")).withColumn("rank", F.col("rank") + 1)


# Field names of a chat client's message export, read as text so ids that decayed to floats ("3981.0") survive.
TELEGRAM_EXPORT_DDL = (
    "chat string, messageID string, messageSender string, messageReplyID string, messageDatetime string, "
    "messageViews string, messageForwards string, messageReactions string, messageText string"
)


def _long_id(c: str):
    """A possibly float-formatted id as ``bigint`` (``'3981.0'`` -> 3981); null when it is not a whole number."""
    dec = F.col(c).try_cast("decimal(38,6)")
    return F.when(dec == F.floor(dec), dec.cast("decimal(38,0)").try_cast("bigint"))


def normalize_telegram(raw: DataFrame, exported_at=None) -> DataFrame:
    """Landed chat exports in the message schema (snake case, typed ids, UTC timestamps).

    ``exported_at`` defaults to the export file's modification time, which
    is when the export ran.
    """
    exported = exported_at if exported_at is not None else F.col("_metadata.file_modification_time")
    return raw.select(
        F.col("chat"), _long_id("messageID").alias("message_id"), _long_id("messageSender").alias("message_sender"),
        _long_id("messageReplyID").alias("message_reply_id"),
        F.try_to_timestamp(F.col("messageDatetime")).alias("message_datetime"),
        _long_id("messageViews").alias("message_views"), _long_id("messageForwards").alias("message_forwards"),
        F.col("messageReactions").alias("message_reactions"), F.col("messageText").alias("message_text"),
        exported.cast("timestamp").alias("exported_at"),
    )


def read_telegram_exports(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines chat exports under ``path`` as message rows."""
    return normalize_telegram(spark.read.schema(TELEGRAM_EXPORT_DDL).json(path))


NEWS_FEED_DDL = (
    "country string, lang string, term string, day date, "
    "entries array<struct<title:string,link:string,published:string>>"
)


def normalize_news_entries(feeds: DataFrame) -> DataFrame:
    """One news index row per feed entry, tagged with the search's country, language, term and day."""
    rows = feeds.select("country", "lang", "term", "day", F.explode("entries").alias("e"))
    return rows.select(
        F.col("e.title").alias("title"), F.col("e.link").alias("link"), F.col("e.published").alias("published"),
        F.col("country").alias("alpha2_code"), F.col("lang").alias("language_code"),
        F.col("term").alias("search_term"), F.col("day").alias("date"),
    )


def read_news_feeds(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines search results (one line per search and day) as news index rows."""
    return normalize_news_entries(spark.read.schema(NEWS_FEED_DDL).json(path))
