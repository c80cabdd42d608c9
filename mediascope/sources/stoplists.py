"""Stoplists from the ``stopwords`` lookup table (``lang``, ``word``).

Spark ships stopword lists for many languages but not Ukrainian, so the jobs
take the words from a table the caller maintains. A stoplist is small and
bounded; it is collected once (behind a size check) and embedded in the plan
as a hash-set literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STOPWORDS = 200_000


def stoplist_words(stopwords: DataFrame, langs: list[str] | None = None, lower: bool = False) -> list[str]:
    """Distinct words of ``langs`` (all languages when ``None``), optionally lower-cased."""
    df = stopwords if langs is None else stopwords.where(F.col("lang").isin(langs))
    col = F.lower("word") if lower else F.col("word")
    rows = df.select(col.alias("w")).where(F.col("w").isNotNull()).distinct().limit(MAX_STOPWORDS + 1).collect()
    if len(rows) > MAX_STOPWORDS:
        raise ValueError(f"stoplist has more than {MAX_STOPWORDS} words; join against it instead")
    return sorted(r["w"] for r in rows)


def default_stoplist(spark, langs: list[str]) -> list[str]:
    """Spark's built-in stopwords for the languages it knows (by English language name)."""
    from pyspark.ml.feature import StopWordsRemover

    words: set[str] = set()
    for lang in langs:
        try:
            words.update(StopWordsRemover.loadDefaultStopWords(lang))
        except Exception:
            continue
    return sorted(words)
