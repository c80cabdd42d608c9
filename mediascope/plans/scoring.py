"""Model scoring jobs: sentiment, emotion, long-text sentiment, entities, translation and token cost.

Every job takes a model loader (see ``operators.inference``); the defaults are
the built-in stand-ins of ``operators.lexicon``. Each distinct text is scored
once, scoring failures become a per-row ``status`` instead of stopping the job,
and the scored table is written before it is returned, so the models run once
per text per job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from mediascope.functions import scores as SC
from mediascope.operators import aggregates as A
from mediascope.functions import text as T
from mediascope.operators import inference as INF
from mediascope.operators import lexicon as LX
from mediascope.operators.ranking import extremes_per_group
from mediascope.operators.text_ops import chunk_text, fitting_parts
from mediascope.plans import news as N
from mediascope.plans import tweets as TW
from mediascope.plans.common import current, tables, write_scored

ENTITY = ArrayType(StructType([
    StructField("word", StringType()), StructField("type", StringType()), StructField("score", DoubleType()),
    StructField("start", IntegerType()), StructField("end", IntegerType()),
]))

# Price of 1,000 tokens of the hosted translation model the dashboard budgets for.
PRICE_PER_1K_TOKENS = 0.0002


def sentiment_of(df: DataFrame, text: str, loader: Callable = LX.sentiment_model) -> DataFrame:
    """``df`` plus ``probs`` (negative, neutral, positive), ``sentiment`` and ``status``."""
    return INF.classify(df, text, loader, LX.SENTIMENT_LABELS, label_col="sentiment")


def sentiment_scoring(spark: SparkSession, base_dir: str, loader: Callable = LX.sentiment_model,
                      min_chars: int = 100, output: str | None = None) -> DataFrame:
    """Sentiment of every current chat message longer than ``min_chars`` characters."""
    rows = current(spark, base_dir).where(F.char_length("message_text") > min_chars)
    scored = sentiment_of(rows.select("chat", "message_id", "message_text"), "message_text", loader)
    return write_scored(scored.select("chat", "message_id", "sentiment", "status"), output, "sentiment_scoring")


def emotion_scoring(spark: SparkSession, base_dir: str, loader: Callable = LX.emotion_model,
                    output: str | None = None) -> DataFrame:
    """Emotion probabilities (anger, joy, optimism, sadness) and top emotion of each tweet with text.

    Handles and links are masked first, as the emotion model expects.
    """
    tw = TW.tweets(spark, base_dir).where(F.col("text").isNotNull() & (F.col("text") != ""))
    masked = tw.select("query", "id", T.mask_handles("text").alias("text"))
    scored = INF.classify(masked, "text", loader, LX.EMOTION_LABELS, label_col="emotion")
    return write_scored(scored.select("query", "id", "probs", "emotion", "status"), output, "emotion_scoring")


def long_text_sentiment(spark: SparkSession, base_dir: str, loader: Callable = LX.sentiment_model,
                        size: int = 400, threshold: int = 512, output: str | None = None) -> DataFrame:
    """Sentiment of texts of any length: chunks of ``size`` characters scored, probabilities averaged.

    A text of at most ``threshold`` characters is one chunk. Chunk scores are
    averaged per message with one aggregate keyed by message, then the top
    label is taken from the mean. A message with a chunk that can't be scored
    keeps its row, without a label.
    """
    rows = current(spark, base_dir).where(F.col("message_text").isNotNull())
    chunks = chunk_text(rows.select("chat", "message_id", "message_text"), "message_text", size, threshold)
    scored = sentiment_of(chunks, "chunk", loader)
    n = len(LX.SENTIMENT_LABELS)
    mean = scored.groupBy("chat", "message_id").agg(
        F.when(F.count_if(F.col("status") != "ok") == 0, F.array(*[F.avg(F.get("probs", F.lit(i))) for i in range(n)])).alias("probs")
    )
    out = mean.withColumn("sentiment", F.when(F.col("probs").isNotNull(), SC.top_label("probs", LX.SENTIMENT_LABELS)))
    return write_scored(out.select("chat", "message_id", "probs", "sentiment"), output, "long_text_sentiment")


def entity_tagging(spark: SparkSession, base_dir: str, loader: Callable = LX.entity_model,
                   output: str | None = None) -> DataFrame:
    """Entities of each deduplicated tweet after emoji and punctuation removal."""
    prepared = TW.tweet_entity_text(spark, base_dir)
    scored = INF.score_distinct(prepared, "text", loader, ENTITY)
    out = scored.select("query", "id", F.coalesce("value", F.array().cast(ENTITY)).alias("entities"), "status")
    return write_scored(out.drop("status"), output, "entity_tagging")


def news_sentiment(index: DataFrame, pages: DataFrame, loader: Callable = LX.sentiment_model) -> DataFrame:
    """One sentiment per merged index story from its cleaned article body.

    Bodies are deduplicated before scoring (several stories can share an
    article key and several keys a body); a story without a cleaned body gets
    ``not_found``.
    """
    merged = N.with_article_key(N.merge_news_index(index))
    bodies = N.clean_articles(N.latest_articles(N.extract_articles(pages)))
    scored_bodies = sentiment_of(bodies, "text", loader).select("article_key", "sentiment", "status")
    joined = merged.join(scored_bodies, "article_key", "left")
    return joined.select(
        "title", "published", "alpha2_code", "language_code", "sentiment",
        F.coalesce("status", F.lit("not_found")).alias("status"),
    )


def news_sentiment_job(spark: SparkSession, base_dir: str, loader: Callable = LX.sentiment_model,
                       output: str | None = None) -> DataFrame:
    t = tables(spark, base_dir)
    return write_scored(news_sentiment(t.news_index, t.news_pages, loader), output, "news_sentiment")


def token_counts(df: DataFrame, text: str, loader: Callable | None = None) -> DataFrame:
    """``df`` plus ``tokens``: a model tokenizer's count, or by default a JVM-side word-piece estimate.

    The default counts runs of letters or digits plus every other non-space
    character, close to what byte-pair tokenizers give for prose. A loader's
    model must return one token count per text.
    """
    if loader is None:
        return df.withColumn("tokens", F.coalesce(F.regexp_count(F.col(text), F.lit(r"(?U)\w+|[^\w\s]")), F.lit(0)).cast("long"))
    scored = INF.score_distinct(df, text, loader, IntegerType())
    return scored.withColumn("tokens", F.coalesce("value", F.lit(0)).cast("long")).drop("value", "status")


def token_cost(spark: SparkSession, base_dir: str, loader: Callable | None = None,
               price_per_1k: float = PRICE_PER_1K_TOKENS) -> DataFrame:
    """Tokens and cost per chat and in total (``chat`` null) of current message texts.

    One rollup gives the per-chat subtotals and the grand total in the same
    partial-then-final aggregate.
    """
    rows = current(spark, base_dir).where(F.col("message_text").isNotNull())
    counted = token_counts(rows.select("chat", "message_id", "message_text"), "message_text", loader)
    out = counted.rollup("chat").agg(F.count("*").alias("rows"), F.sum("tokens").alias("tokens"))
    return out.withColumn("cost", F.col("tokens") * F.lit(price_per_1k) / F.lit(1000.0))


def extremes_subset(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The translation subset: the ``k`` least and ``k`` most reacted-to messages of each chat.

    This form needs no topics; with fitted topics, ``reaction_extremes`` of
    the dashboard plan picks the extremes per region and topic instead.
    """
    cur = current(spark, base_dir).where(F.col("message_text").isNotNull())
    rc = cur.withColumn("reaction_count", SC.reaction_count("message_reactions"))
    return extremes_per_group(rc, ["chat"], "reaction_count", ["message_id"], k).select("chat", "message_id")


def translate(df: DataFrame, text: str, loader: Callable = LX.translation_model, max_chars: int | None = None) -> DataFrame:
    """``df`` plus ``text_en`` and ``status``: each distinct text translated once.

    The model gets texts of fewer than ``max_chars`` characters. Longer ones are
    cut at sentence ends, and their translated parts joined again in order; if a
    part fails, the text has status ``error``.
    """
    if max_chars is None:
        return INF.score_distinct(df, text, loader, StringType()).withColumnRenamed("value", "text_en")
    key = ["_text1", "_text2"]
    keyed = df.select("*", *(c.alias(k) for c, k in zip(INF.text_key(text), key)))
    unique = keyed.where(F.col(text).isNotNull()).groupBy(*key).agg(F.any_value(text).alias("_text"))
    parts = unique.select(*key, F.posexplode(fitting_parts("_text", max_chars - 1)).alias("_no", "_part"))
    # Models may trim their input, so the white space between parts is kept aside.
    gap = F.when(F.col("_no") > 0, F.regexp_extract("_part", r"(?U)^\s*", 0)).otherwise("")
    parts = parts.withColumn("_gap", gap).withColumn("_part", F.substring("_part", F.length("_gap") + 1, F.length("_part")))
    scored = INF.score_distinct(parts, "_part", loader, StringType())
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_no", "_gap", "value"))), lambda x: F.concat(x["_gap"], x["value"])), "")
    whole = scored.groupBy(*key).agg(
        F.when(F.count("value") == F.count("*"), joined).alias("text_en"), F.when(F.count_if(F.col("status") != "ok") == 0, "ok").otherwise("error").alias("status"))
    return keyed.join(whole, key, "left").withColumn("status", F.coalesce("status", F.lit("error"))).drop(*key)


def translate_posts(spark: SparkSession, base_dir: str, subset: str = "extremes", loader: Callable = LX.translation_model,
                    max_chars: int = 512, output: str | None = None) -> DataFrame:
    """English text of current chat messages: all of them (``subset='all'``) or the reaction extremes."""
    cur = current(spark, base_dir).where(F.col("message_text").isNotNull()).select("chat", "message_id", "message_text")
    if subset == "extremes":
        cur = cur.join(extremes_subset(spark, base_dir), ["chat", "message_id"], "left_semi")
    out = translate(cur, "message_text", loader, max_chars)
    return write_scored(out.select("chat", "message_id", "message_text", "text_en", "status"), output, "translate_posts")


def attach_translations(spark: SparkSession, base_dir: str, loader: Callable = LX.translation_model) -> DataFrame:
    """All current messages with the English text of the translated subset; the rest stay null."""
    cur = current(spark, base_dir).select("chat", "message_id", "message_datetime", "message_text")
    translated = translate_posts(spark, base_dir, "extremes", loader).where(F.col("status") == "ok")
    return cur.join(translated.select("chat", "message_id", "text_en"), ["chat", "message_id"], "left")


def scored_sentiment_trend(spark: SparkSession, base_dir: str, loader: Callable = LX.sentiment_model) -> DataFrame:
    """Weekly counts per sentiment label of model-scored chat messages: ``(iso_year, iso_week, sentiment, posts)``.

    The scored table is joined back to the current messages for their times;
    failed rows (null label) are left out.
    """
    scored = sentiment_scoring(spark, base_dir, loader).where(F.col("status") == "ok")
    timed = current(spark, base_dir).select("chat", "message_id", "message_datetime").where(F.col("message_datetime").isNotNull())
    joined = timed.join(scored.select("chat", "message_id", "sentiment"), ["chat", "message_id"])
    return A.sentiment_trend(joined, "message_datetime", "sentiment").select("iso_year", "iso_week", "sentiment", "posts")
