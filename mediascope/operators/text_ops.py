"""Row-multiplying text operators: chunks and sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chunk_text(df: DataFrame, text: str, size: int = 400, threshold: int = 512,
               chunk_no: str = "chunk_no", chunk: str = "chunk") -> DataFrame:
    """One row per non-overlapping chunk of ``size`` characters for texts over ``threshold``.

    A text of at most ``threshold`` characters is one chunk. Chunks are cut by
    code point with ``substring`` and numbered from 0; joined in order they give
    the text back. Empty texts give no rows.
    """
    n = F.char_length(text)
    long = n > threshold
    width = F.when(long, F.lit(size)).otherwise(n)
    count = F.when(long, F.ceil(n / F.lit(float(size))).cast("int")).otherwise(F.lit(1))
    base = df.where(F.col(text).isNotNull() & (n > 0)).withColumn("_w", width).withColumn("_n", count)
    exploded = base.select("*", F.posexplode(F.sequence(F.lit(0), F.col("_n") - 1)).alias(chunk_no, "_i"))
    out = exploded.withColumn(chunk, F.substring(F.col(text), F.col("_i") * F.col("_w") + 1, F.col("_w")))
    return out.withColumn(chunk_no, F.col(chunk_no).cast("int")).drop("_w", "_n", "_i", text)


def fitting_parts(text: str, size: int) -> Column:
    """A text in parts of at most ``size`` characters, which joined give it back.

    A part ends after the last sentence that fits, else before white space, and
    within a word only if the word is longer than a part.
    """
    part = rf"(?Us)(.{{1,{size}}}\z|.{{0,{size - 1}}}[.!?…](?=\s)|.{{1,{size}}}(?=\s)|.{{1,{size}}})"
    return F.when(F.char_length(text) <= size, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(part), 1))


# A sentence ends at ., ! or ? (possibly repeated, possibly closing quotes) followed by white space or the end.
SENTENCE = r"(?U)\S[^.!?]*+(?:[.!?]++(?![\"'»”)]*+(?:\s|$))[^.!?]*+)*+[.!?]*+[\"'»”)]*+"


def split_sentences(df: DataFrame, text: str, min_chars: int = 500, sentence_no: str = "sentence_no",
                    sentence: str = "sentence") -> DataFrame:
    """One row per sentence of each text longer than ``min_chars`` characters, numbered from 0.

    Sentences are maximal runs up to and including terminal punctuation; the
    surrounding white space is trimmed. Shorter texts are not split.
    """
    long = df.where(F.char_length(text) > min_chars)
    parts = F.regexp_extract_all(F.col(text), F.lit("(" + SENTENCE + ")"), 1)
    cleaned = F.filter(F.transform(parts, lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", "")), lambda s: s != "")
    out = long.select("*", F.posexplode(cleaned).alias(sentence_no, sentence))
    return out.withColumn(sentence_no, F.col(sentence_no).cast("int")).drop(text)
