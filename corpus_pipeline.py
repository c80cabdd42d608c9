"""A training corpus from raw documents: five stages, each of which works on all that the one before it kept.

1. Quality rules reject documents that are unusual for their language and source.
2. One document of each group of near-duplicates stays.
3. Documents with text of benchmark items go.
4. Personal data gives way to its kind.
5. What is left is packed into training sequences.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediascope.llm import decontamination, near_duplicates, packing, personal_data, quality
from mediascope.session import checkpoint_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    kept = quality.judge_quality(docs).where("kept").select("_key").distinct()
    return docs.withColumn("_key", quality.quality_key("doc_id", "text", "lang", "source")).join(kept, "_key", "left_semi").drop("_key")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with shingle sets of five words that are alike by 0.8 or more."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("_a", "_b").distinct()
    keyed = docs.withColumn("_a", F.xxhash64("text")).withColumn("_b", F.xxhash64(F.lit(1), "doc_id", "text"))
    return keyed.join(kept, ["_a", "_b"], "left_semi").dropDuplicates(["_a", "_b"]).drop("_a", "_b")


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten words in a row of a benchmark item."""
    return decontamination.without_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each stage's result is written to the shared folder and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
