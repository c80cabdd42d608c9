import datetime
import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from mediascope.llm import archives
from mediascope.llm.archives import LoserTree, read_index, url_key, write_archives


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for n in range(1, 12):
        runs = [sorted(rng.randint(0, 9) for _ in range(rng.randint(0, 8))) for _ in range(n)]
        assert list(LoserTree(runs, lambda x: (x,))) == sorted(x for run in runs for x in run)
    assert list(LoserTree([], lambda x: (x,))) == []


def test_url_keys(spark):
    urls = [("https://www.Example.com:80/A?b=1#c", "com,example)/a?b=1"), ("http://u@b.org", "org,b)"), (None, ")"), ("no scheme", "no scheme)")]
    assert [(r.u, r.k) for r in spark.createDataFrame(urls, "u string, w string").select("u", url_key(F.col("u")).alias("k")).collect()] == urls


def test_archives_give_back_every_page_in_order(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(archives, "FILE_RECORDS", 7)
    long, tricky = "<p>päge</p>" * 20, "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 4
    pages = [(i, f"http://h{i % 5}.example/{i % 3}", h) for i, h in enumerate([long, long, tricky, None, "", "x", "x", long + "!", tricky, "\n" * 120] * 4)]
    pages += [(100, None, long), (0, "http://again\r\nX: 1", long), (None, "http://none", long), (None, "http://none", "alone" * 40)]
    at = datetime.datetime(2024, 1, 1)
    rows = [(*p, at + datetime.timedelta(minutes=-i), 1) for i, p in enumerate(pages)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, captured timestamp, digest int").repartition(6), f"{tmp_out}/a")
    found = read_index(spark, f"{tmp_out}/a").collect()
    first = {}
    for i, _, h in pages:
        if i is not None and len((h or "").encode()) >= 100:
            first[h] = min(i, first.get(h, i))
    want = Counter()
    for i, _, h in pages:
        raw = (h or "").encode()
        new = h not in first or first[h] == i
        want[i, len(raw), hashlib.sha256(raw).hexdigest(), "response" if new else "revisit", None if new else first[h]] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == want
    order = [(",".join(reversed((r.url or "").removeprefix("http://").split("/")[0].split("."))), (r.url or "").split("/")[-1], r.captured) for r in found]
    assert order == sorted(order)


def test_no_pages(spark, tmp_out):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string, captured timestamp"), f"{tmp_out}/a")
    assert read_index(spark, f"{tmp_out}/a").collect() == []
