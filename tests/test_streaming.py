"""Streaming ingest and counts on small export files written by the test, stopped and restarted."""

import datetime as dt
import os

import pytest

from mediascope.schemas import schema
from mediascope.sources.stored import StoredTable
from mediascope.streaming import counts as SC
from mediascope.streaming import ingest as SI

T0 = dt.datetime(2022, 3, 1, 12, 0)


def msg(chat, mid, minutes, text, exported_days, views=1):
    when = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    return (chat, mid, 7, None, when, views, 0, None, text, T0 + dt.timedelta(days=exported_days))


def land(spark, folder, rows):
    spark.createDataFrame(rows, schema("messages")).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_restart_late_rows_quarantine_and_replay(spark, tmp_out):
    landing, sink, ckpt, quar = (os.path.join(tmp_out, p) for p in ("landing", "sink", "ckpt", "quarantine"))
    # Made-up exports: a repeat of the same message, a re-export with more views, a late row, an undated row.
    first = [msg("a", 1, 0, "hallo welt", 1), msg("a", 1, 0, "hallo welt", 1), msg("a", 2, 5, None, 1),
             msg("b", 9, None, "ohne zeit", 1)]
    land(spark, landing, first)
    SI.ingest_stream(spark, landing, sink, ckpt, quar)
    second = [msg("a", 1, 0, "hallo welt", 30, views=99), msg("a", 3, -10000, "late row", 30), msg("a", 2, 5, None, 30)]
    land(spark, landing, second)
    SI.ingest_stream(spark, landing, sink, ckpt, quar)
    SI.ingest_stream(spark, landing, sink, ckpt, quar)
    got = SI.read_merged(spark, sink).collect()
    keys = [(r["chat"], r["message_datetime"], r["message_text"]) for r in got]
    assert len(keys) == len(set(keys)) == 3
    kept = {r["message_id"]: r for r in got}
    assert kept[1]["message_views"] == 1
    assert 3 in kept
    assert StoredTable(spark, quar).read().count() == 1


def counts(spark, changes):
    return {(r["query"], r["bucket_start"].day): r["tweet_count"] for r in SC.read_counts(spark, changes).collect()}


def test_counts_follow_the_latest_version_of_a_message(spark, tmp_out):
    landing, changes, ckpt = (os.path.join(tmp_out, p) for p in ("landing", "changes", "ckpt"))
    queries = {"housing": [["wohnung"]], "asylum": [["asyl"]]}
    # Made-up exports.
    land(spark, landing, [msg("a", 1, 0, "suche wohnung", 1), msg("a", 2, 0, "asyl antrag", 1), msg("a", 3, None, "wohnung", 1), msg("a", 4, 0, None, 1)])
    SC.count_stream(spark, landing, changes, ckpt, queries)
    assert counts(spark, changes) == {("housing", 1): 1, ("asylum", 1): 1}
    # Message 1 has another text now, message 2 moved to the next day, and an old export of message 1 arrives late.
    land(spark, landing, [msg("a", 1, 0, "asyl frage", 3, views=5), msg("a", 2, 24 * 60, "asyl antrag", 3), msg("a", 1, 0, "wohnung wohnung", 2)])
    SC.count_stream(spark, landing, changes, ckpt, queries)
    assert counts(spark, changes) == {("asylum", 1): 1, ("asylum", 2): 1}


def test_counts_after_a_stop_between_writes(spark, tmp_out):
    landing, changes, ckpt = (os.path.join(tmp_out, p) for p in ("landing", "changes", "ckpt"))
    queries = {"housing": [["wohnung"]]}
    land(spark, landing, [msg("a", 1, 0, "wohnung", 1), msg("a", 2, 0, "wohnung", 1)])
    SC.count_stream(spark, landing, changes, ckpt, queries)
    land(spark, landing, [msg("a", 2, 0, "nichts", 2), msg("a", 3, 0, "wohnung", 2)])
    write = SC.write_changes

    def stopped(df, batch, path):
        write(df, batch, path)
        raise RuntimeError("stopped after the write, before the batch was done")

    SC.write_changes = stopped
    try:
        with pytest.raises(Exception, match="stopped after the write"):
            SC.count_stream(spark, landing, changes, ckpt, queries)
    finally:
        SC.write_changes = write
    SC.count_stream(spark, landing, changes, ckpt, queries)
    assert counts(spark, changes) == {("housing", 1): 2}


def test_changes_are_summed_before_they_are_gathered(spark):
    rows = [("q", T0, 1), ("q", T0, 1), ("r", T0, 1), ("r", T0, -1)]
    sums = SC.summed(spark.createDataFrame(rows, SC.CHANGES).repartition(4))
    assert [tuple(r) for r in sums.collect()] == [("q", T0, 2)] and sums.rdd.getNumPartitions() == 1
    assert "Coalesce" not in sums._jdf.queryExecution().executedPlan().toString()
