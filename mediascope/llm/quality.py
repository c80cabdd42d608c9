"""Quality rules with thresholds that follow from the corpus.

What is normal differs between languages and sources, so no cut-off is fixed. Mergeable quantile sketches describe each
measure per language and source. A document is rejected if a measure lies far outside of what is usual among documents of
its kind. The spread is taken from the lower half only, so that a source with much junk doesn't make junk usual.

A single document can't tell what its source is like. So the language has a say in what is usual, which halves with each
further document of the source, and one in how far measures spread, which fades more slowly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediascope.session import checkpoint_dir

BLANKS = " \t\n\x0b\f\r"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# How many times the distance from the lower quartile to the median a measure may lie off the median, plus this slack.
SPREADS = 12
SLACK = {"symbols_per_word": 0.1, "word_length": 0.8, "repeated_lines": 0.6}
# The language's say in the spread has fallen to a half when a source has about so many documents.
SPREAD_DOCUMENTS = 16
# Thresholds of this many kinds of documents are sent to all tasks; more are joined by shuffle.
BROADCAST_KINDS = 50_000


def with_counts(texts: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of the whole ``text``, and drops it."""
    plain = F.btrim("text", F.lit(BLANKS))
    split = texts.withColumn("words", F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, r"[\x20\x09-\x0D]+")))
    split = split.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")).withColumn("n_words", F.size("words").cast("long"))
    # Code and place of each three-word window in one number: sorting brings equal windows together.
    word = lambda i: F.get("words", i)
    code = lambda i: F.pmod(F.xxhash64(word(i), word(i + 1), word(i + 2)), F.expr("9223372036854775807L div n_words")) * F.col("n_words") + i
    places = F.when(F.col("n_words") > 2, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    windows = split.withColumn("windows", F.sort_array(F.transform(places, code)))
    content = lambda x: x - x % F.col("n_words")
    repeated = lambda x, i: F.coalesce(content(x) == content(F.get("windows", i - 1)), F.lit(False)) | F.coalesce(content(x) == content(F.get("windows", i + 1)), F.lit(False))
    found = windows.withColumn("found", F.sort_array(F.transform(F.filter("windows", repeated), lambda x: x % F.col("n_words"))))
    # Each repeated window adds the words up to the next one, three at most.
    added = F.transform("found", lambda x, i: F.least(F.coalesce(F.get("found", i + 1) - x, F.lit(3)), F.lit(3)))
    names = [c for c in texts.columns if c != "text"]
    return found.select(
        *names, "n_words", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_repeat_words"))


def _usual(sketch: Column, slack: float) -> tuple[Column, Column]:
    """The usual value that a sketch shows, and how far others may lie off it."""
    lower, median = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
    return median, SPREADS * (median - lower) + slack


def thresholds(measures: DataFrame) -> DataFrame:
    """(lang, source, a usual range for each measure) from documents (lang, source, measures)."""
    sketched = measures.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(c) for c in SLACK)).checkpoint()
    language = sketched.groupBy("lang").agg(*(F.kll_merge_agg_double(c).alias(f"all_{c}") for c in SLACK))

    def blended(c: str, slack: float) -> Column:
        (own, own_reach), (whole, whole_reach) = _usual(F.col(c), slack), _usual(F.col(f"all_{c}"), slack)
        middle = own + (whole - own) * F.pow(F.lit(0.5), F.col("n") - 1)
        # A few documents show too little spread, never too much of it.
        reach = own_reach + F.greatest(whole_reach - own_reach, F.lit(0.0)) * SPREAD_DOCUMENTS / (F.col("n") + SPREAD_DOCUMENTS - 1)
        return F.struct((middle - reach).alias("low"), (middle + reach).alias("high")).alias(c)

    return sketched.join(language, "lang").select("lang", "source", *(blended(c, slack) for c, slack in SLACK.items()))


def judge_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(``id``, _key, counts, base_failed, kept) for each row.

    ``base_failed`` are texts of fewer than ``FEWEST_WORDS`` words, or with over ``MOST_REPEATED_PERCENT`` % of their
    words in three-word windows found more than once. The others are ``kept`` if every measure is usual for their
    language and source. A null text has no words; null languages and sources are kinds of their own; further columns
    are ignored. ``_key`` is a code of the four columns.
    """
    checkpoint_dir(docs.sparkSession)
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias
    rows = docs.select(F.col(id).alias("id"), quality_key(id, text, lang, source).alias("_key"), known(lang)("lang"), known(source)("source"),
                       F.coalesce(text, F.lit("")).alias("text"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = with_counts(rows).withColumn("base_failed", failed).checkpoint()
    ratio = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    measured = counted.withColumns({
        "symbols_per_word": ratio("n_symbols", "n_words"), "word_length": ratio("word_chars", "n_words"), "repeated_lines": ratio("n_dup_lines", "n_lines")})
    usual = thresholds(measured.where("not base_failed")).select("lang", "source", F.struct(*SLACK).alias("usual")).checkpoint()
    if usual.count() <= BROADCAST_KINDS:
        usual = F.broadcast(usual)
    fits = F.lit(True)
    for c in SLACK:
        fits = fits & F.col(c).between(F.col(f"usual.{c}.low"), F.col(f"usual.{c}.high"))
    return measured.join(usual, ["lang", "source"], "left").select(
        F.col("id").alias(id), "_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept"))


def quality_key(id: str, text: str, lang: str, source: str) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), id, text, lang, source).alias("b"))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of all documents, and which pass the rules of their language and source."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("_key")
