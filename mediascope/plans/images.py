"""Image jobs: caption documents per image, and topics of image embeddings described by captions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediascope.operators import density as DN
from mediascope.operators import lookups as L
from mediascope.operators import topics as TP
from mediascope.operators import vectors as V


def caption_documents(captions: DataFrame, images: DataFrame) -> DataFrame:
    """``(image_id, captions)``: ids normalised, captions comma-joined in input order, only images that exist.

    ``captions`` has ``img_id, img_caption, seq``; ``images`` lists the
    image files that exist (``img_id``), for example a ``binaryFile`` listing
    of the image folder.
    """
    return L.caption_documents(captions, images)


def image_topics(images: DataFrame, captions: DataFrame, stoplist: list[str], method: str = "kmeans", k: int = 10,
                 min_cluster_size: int = 50, seed: int = 42, terms: int = 5) -> DataFrame:
    """``(topic, size, name, terms)``: clusters of image embeddings described by their captions' top terms.

    ``images`` has ``image_id, embedding``; ``captions`` has ``image_id,
    captions`` (from ``caption_documents``). ``method`` is ``kmeans`` (``k``
    clusters, no outliers) or ``density`` (noise is ``-1``). Terms are the
    class-based TF-IDF terms of each cluster's captions.
    """
    if method == "kmeans":
        clustered = V.kmeans(images, "embedding", k, seed).select("image_id", F.col("cluster").alias("topic"))
    else:
        clustered = DN.density_clusters(images, "image_id", "embedding", min_cluster_size, min_cluster_size)
    docs = clustered.join(captions, "image_id").select(F.col("image_id").cast("string").alias("doc_key"), "topic",
                                                      F.col("captions").alias("text"))
    top = TP.topic_terms(TP.term_counts(docs, stoplist), terms)
    named = top.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t"))
    sizes = clustered.groupBy("topic").agg(F.count("*").alias("size"))
    out = sizes.join(named, "topic", "left").withColumn("terms", F.transform(F.coalesce("_t", F.array()), lambda s: s["term"]))
    return out.select("topic", "size", F.concat_ws("_", F.col("topic").cast("string"), "terms").alias("name"), "terms")
