"""Tables that grow by batches: reruns, stored rows against new ones, stops half-way."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mediascope.plans.chats import merge_exports, merged_messages, telegram_ingest_merge
from mediascope.schemas import MESSAGE_COLUMNS
from mediascope.sources.stored import StoredTable, merge_increment
from mediascope.sources.tables import Tables

KIND = "day int, name string, value int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stored_rows_win_and_reruns_add_nothing(spark, tmp_out):
    table = StoredTable(spark, tmp_out + "/t", ["day"])
    assert table.read() is None
    first = spark.createDataFrame([(1, "a", 5), (1, "a", 4), (2, None, 1), (None, "c", 1)], KIND)
    assert merge_increment(table, first, ["day", "name"], ["value"]) == 3
    second = spark.createDataFrame([(1, "a", 0), (2, None, 0), (None, "c", 0), (2, "b", 7)], KIND)
    assert merge_increment(table, second, ["day", "name"], ["value"]) == 1
    assert merge_increment(table, second.limit(2), ["day", "name"], ["value"]) == 0
    expected = sorted([("a", 4, 1), (None, 1, 2), ("c", 1, None), ("b", 7, 2)], key=str)
    assert rows(table.read().select("name", "value", "day")) == expected
    table.compact()
    assert rows(table.read().select("name", "value", "day")) == expected
    assert len(table.manifest()["folders"]) == 1


def test_a_batch_joins_whole_or_not_at_all(spark, tmp_out):
    table = StoredTable(spark, tmp_out + "/t")
    table.append(spark.createDataFrame([(1, "a", 5)], KIND))
    publish = table._publish
    table._publish = lambda *_: (_ for _ in ()).throw(OSError("stopped"))
    with pytest.raises(OSError):
        table.append(spark.createDataFrame([(2, "b", 5)], KIND))
    assert table.read().count() == 1
    table._publish = publish
    # Another job publishes first.
    other = StoredTable(spark, table.path)
    version = table.version()
    other.append(spark.createDataFrame([(3, "c", 5)], KIND))
    with pytest.raises(RuntimeError):
        table._publish([], other.read().schema, version + 1)
    assert table.read().count() == 2


def test_empty_first_batch(spark, tmp_out):
    table = StoredTable(spark, tmp_out + "/t", ["day"])
    table.append(spark.createDataFrame([], KIND))
    assert table.read().count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exports_merged_again_change_nothing(spark, request, tmp_out, folder):
    messages = Tables(spark, request.getfixturevalue(folder)).messages
    merged, undated = merged_messages(spark, os.path.join(tmp_out, "m")), StoredTable(spark, os.path.join(tmp_out, "u"))
    whole = telegram_ingest_merge(spark, request.getfixturevalue(folder), os.path.join(tmp_out, "whole"))
    by_export = messages.selectExpr("percentile(unix_seconds(exported_at), 0.5)").first()[0]
    early = F.unix_seconds("exported_at") <= by_export
    merge_exports(messages.where(early), merged, undated)
    merge_exports(messages.where(~early | early.isNull()), merged, undated)
    assert merge_exports(messages.where("message_id % 3 = 0"), merged, undated) == 0
    assert rows(merged.read().select(MESSAGE_COLUMNS)) == rows(whole)
    assert undated.read().count() == messages.where("message_datetime is null").distinct().count()
