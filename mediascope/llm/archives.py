"""Web archives (WARC) of fetched pages, and one index of their captures in global order.

Pages are written as archive files whose records are sorted by URL key and capture time: each file is a sorted run.
Reading them back gives one index row for each record. Tasks that each take a range of keys then merge the runs with a
loser tree, so the captures of a URL follow each other in the order in which they were made.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediascope.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Payloads under this many bytes are always stored.
REVISIT_BYTES = 100
# Bounds the size of an archive file, which is read as a whole.
FILE_RECORDS = 5000

INDEX = ("page_id long, url string, captured timestamp, record_type string, refers_to long, payload_bytes long, payload_digest string, "
         "file string, position long")
FIELDS = [part.split()[0] for part in INDEX.split(", ")]


def url_key(url: Column) -> Column:
    """Sort key of a URL: host from right to left, then path and query. Scheme, port, letter case and fragment don't count."""
    plain = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", ""))
    host = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*", 0), r"^.*@|:\d*$|^www\.", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(plain, r"^[^/?]*(.*)$", 1))


def _record() -> Column:
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    page = lambda id: F.concat(F.lit("<urn:page:"), id.cast("string"), F.lit(">"))
    new = F.col("refers_to").isNull()
    block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.octet_length("html").cast("string")),
        F.lit("\r\n"), F.when(new, F.col("html")).otherwise(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(new, "response").otherwise("revisit")), line("WARC-Record-ID", page(F.col("page_id"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "%0A")), line("WARC-Date", F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))), line("WARC-Refers-To", page(F.col("refers_to"))),
        line("Content-Type", F.lit("application/http; msgtype=response")))
    # The writer adds the last line end of each record.
    return F.concat(head, F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n")), block


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes one record for each page (page_id, url, captured, html) to gzipped archives in a new ``folder``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, that with the smallest id is stored and the others
    only refer to it, rows with the same smallest id being stored too. A null html is an empty payload.
    """
    pages = pages.select("page_id", "url", "captured", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    first = (
        pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    record, block = _record()
    pages = pages.join(first, "digest", "left").withColumn("refers_to", F.when(F.coalesce(F.col("page_id") != F.col("first"), F.lit(True)), F.col("first")))
    runs = pages.sortWithinPartitions(url_key(F.col("url")), "captured", "page_id")
    runs.withColumn("block", block).select(record.alias("record")).write.option("lineSep", "\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_RECORDS).text(folder)


def records_of(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, header fields, block) of each record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:end].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        yield at, fields, archive[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next winner takes one path to the root."""

    def __init__(self, runs: list[list], key):
        self.runs = [iter(run) for run in runs]
        self.key = key
        self.heads = [self._next(i) for i in range(len(runs))]
        size = len(runs)
        winners = [0] * size + list(range(size))
        self.losers = [0] * size
        for node in range(size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self.heads[a][:2] <= self.heads[b][:2] else (b, a)
        self.winner = winners[1] if size > 1 else 0

    def _next(self, i: int) -> tuple:
        row = next(self.runs[i], None)
        # A run that has ended loses every match.
        return (1, (), None) if row is None else (0, self.key(row), row)

    def __iter__(self) -> Iterator:
        while self.heads and self.heads[self.winner][0] == 0:
            i = self.winner
            yield self.heads[i][2]
            self.heads[i] = self._next(i)
            node = (i + len(self.heads)) // 2
            while node:
                other = self.losers[node]
                if self.heads[other][:2] < self.heads[i][:2]:
                    self.losers[node], i = i, other
                node //= 2
            self.winner = i


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in the archives of ``folder``, ordered by URL key, time and id over all partitions.

    Sizes and digests of stored payloads are taken from the payloads themselves. ``position`` is the record's place in
    its uncompressed file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name, fields: int(fields[name][10:-1]) if name in fields else None
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for at, fields, block in records_of(zlib.decompress(content.as_py(), 31)):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    stored = fields["WARC-Type"] == "response"
                    size = len(payload) if stored else int(head.rsplit(b": ", 1)[1])
                    digest = hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"][7:]
                    rows.append((number("WARC-Record-ID", fields), fields.get("WARC-Target-URI"), fields.get("WARC-Date"), fields["WARC-Type"],
                                 number("WARC-Refers-To", fields), size, digest, path.as_py(), at))
                if rows:
                    columns = [pa.array(c, pa.int64() if i in (0, 4, 5, 8) else pa.string()) for i, c in enumerate(zip(*rows))]
                    yield pa.RecordBatch.from_arrays(columns, names=FIELDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    index = files.mapInArrow(read, INDEX.replace("timestamp", "string")).withColumn("captured", F.to_timestamp("captured"))
    index = index.withColumn("key", url_key(F.col("url")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        table, runs = pa.Table.from_batches(held), {}
        keys = [table[c].to_pylist() for c in ("key", "captured", "page_id", "position")]
        order = lambda i: tuple((v is not None, v) if v is not None else (False,) for v in (k[i] for k in keys))
        for i, file in enumerate(table["file"].to_pylist()):
            runs.setdefault(file, []).append(i)
        for run in runs.values():
            run.sort(key=keys[3].__getitem__)
        merged = pa.array(list(LoserTree(list(runs.values()), order)), pa.int64())
        yield from table.take(merged).select(FIELDS).to_batches()

    return index.repartitionByRange("key", "captured", "page_id").mapInArrow(merge, INDEX)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Archives all pages in the shared folder of the cluster and returns the capture index read back from there.

    The pages have no capture time; their ids, which follow the crawl, stand in for seconds.
    """
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet").withColumn("captured", F.timestamp_seconds("page_id")), folder)
    return read_index(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "captured")
