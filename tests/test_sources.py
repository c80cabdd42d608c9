"""Readers of landed exports and feeds, on small files written by the test."""

import datetime as dt
import json
import os

from mediascope.operators import filters as FL
from mediascope.sources import tables as TB


def write_lines(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps(r, ensure_ascii=False) + "\n")


def test_telegram_exports_become_typed_messages(spark, tmp_out):
    # Made-up export rows; one id decayed to a float, one reply id missing, one time unparsable.
    rows = [
        {"chat": "c1", "messageID": "3981.0", "messageSender": "-100", "messageReplyID": None,
         "messageDatetime": "2022-03-01T10:00:00Z", "messageViews": "12", "messageForwards": "0",
         "messageReactions": None, "messageText": "Hallo\nWelt"},
        {"chat": "c1", "messageID": "3982", "messageSender": "7", "messageReplyID": "3981.0",
         "messageDatetime": "not a time", "messageViews": "1.5", "messageForwards": None,
         "messageReactions": "ReactionCount(reaction='x', count=2, chosen=False)", "messageText": ""},
    ]
    folder = os.path.join(tmp_out, "exports")
    write_lines(folder, "export.json", rows)
    got = {r["message_id"]: r for r in TB.read_telegram_exports(spark, folder).collect()}
    assert set(got) == {3981, 3982}
    assert got[3981]["message_sender"] == -100 and got[3981]["message_reply_id"] is None
    assert got[3981]["message_datetime"] == dt.datetime(2022, 3, 1, 10, 0)
    assert got[3982]["message_reply_id"] == 3981 and got[3982]["message_datetime"] is None
    assert got[3982]["message_views"] is None
    assert got[3981]["exported_at"] is not None


def test_news_feeds_become_index_rows(spark, tmp_out):
    # Made-up search results.
    rows = [{"country": "CH", "lang": "de", "term": "Flüchtlinge", "day": "2022-03-01",
             "entries": [{"title": "A - Outlet", "link": "http://x/a", "published": "Tue, 01 Mar 2022 08:00:00 GMT"},
                         {"title": "B - Outlet", "link": "http://x/b", "published": None}]},
            {"country": "FR", "lang": "fr", "term": "réfugiés", "day": "2022-03-02", "entries": []}]
    folder = os.path.join(tmp_out, "feeds")
    write_lines(folder, "feeds.json", rows)
    got = TB.read_news_feeds(spark, folder).collect()
    assert sorted(r["link"] for r in got) == ["http://x/a", "http://x/b"]
    assert {r["alpha2_code"] for r in got} == {"CH"} and {r["date"] for r in got} == {dt.date(2022, 3, 1)}


def test_head_is_first_rows_by_order(spark):
    df = spark.range(0, 500).selectExpr("id", "(id * 7919) % 500 AS seq")
    got = sorted(r["seq"] for r in FL.head(df, 25, ["seq"]).collect())
    assert got == list(range(25))
