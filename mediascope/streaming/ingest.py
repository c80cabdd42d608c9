"""Streaming chat ingest: landed export files merged into one message table, exactly once.

Exports land as Parquet files in a landing folder, in export order (a later export's files land after an earlier one's).
The stream reads them with the declared message schema and merges every micro-batch with ``merge_exports``: a key is
stored once, the oldest export winning, and rows without a time go to a table of their own. Both tables take a batch in
one step, so a stop at any moment leaves whole batches only, and a batch that comes again adds nothing.

The merged table is partitioned by the message's UTC month and a batch reads only the months it touches, not the whole
history. Late rows are kept: no watermark drops them, as the table itself knows which keys have come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mediascope.plans.chats import merge_exports, merged_messages
from mediascope.schemas import MESSAGE_COLUMNS, schema
from mediascope.sources.stored import StoredTable


def message_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema("messages"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def merge_batch(batch: DataFrame, sink: str, quarantine: str) -> None:
    """Merge one micro-batch of exports into the sink (and undated rows into the quarantine table)."""
    spark = batch.sparkSession
    batch = batch.persist()
    merge_exports(batch, merged_messages(spark, sink), StoredTable(spark, quarantine))
    batch.unpersist()


def ingest_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, quarantine: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Process every landed export not yet processed (``availableNow``), then stop.

    Progress is kept in ``checkpoint``; calling again later resumes with the files that landed since. After many small
    batches, ``merged_messages(spark, sink).compact()`` puts their files together.
    """
    query = (
        message_stream(spark, landing, max_files_per_trigger).writeStream
        .foreachBatch(lambda df, _id: merge_batch(df, sink, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_merged(spark: SparkSession, sink: str) -> DataFrame:
    """The merged message table, in the input's column order."""
    return merged_messages(spark, sink).read().select(*MESSAGE_COLUMNS)
