"""Tables that grow by whole batches.

A batch is written to a folder of its own and joins the table in one step, when a manifest that lists it is published.
Readers follow the newest manifest, so a job that stops half-way leaves the table as it was, and running it again
completes the work. Folders that no manifest lists are left-overs of such stops and can be deleted at any time.
One job at a time may write to a table; a second one fails instead of losing the other's batch.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mediascope.operators.dedupe import first_per_key


class StoredTable:
    def __init__(self, spark: SparkSession, path: str, partition_by: list[str] | None = None):
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), partition_by or []
        self._jvm = spark.sparkContext._jvm
        self._fs = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def version(self) -> int:
        """Number of the newest manifest; 0 for a table without any."""
        folder = self._at("_manifests")
        if not self._fs.exists(folder):
            return 0
        names = [status.getPath().getName() for status in self._fs.listStatus(folder)]
        return max((int(name.removesuffix(".json")) for name in names if name.endswith(".json") and name[0] != "."), default=0)

    def manifest(self, version: int | None = None) -> dict:
        """The table's ``schema`` and the ``folders`` of its batches, oldest first."""
        version = self.version() if version is None else version
        if not version:
            return {"schema": None, "folders": []}
        stream = self._fs.open(self._at(f"_manifests/{version:08d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self) -> DataFrame | None:
        """All rows, or None if the table has never been written."""
        found = self.manifest()
        if not found["folders"]:
            return None
        schema = StructType.fromJson(found["schema"])
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*[f"{self.path}/{folder}" for folder in found["folders"]]).select(schema.names)

    def _publish(self, folders: list[str], schema: StructType, version: int) -> None:
        draft, final = self._at(f"_manifests/.{uuid.uuid4().hex}"), self._at(f"_manifests/{version:08d}.json")
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps({"schema": schema.jsonValue(), "folders": folders}).encode()))
        out.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"{self.path}: another job has published version {version}")

    def _write(self, rows: DataFrame) -> str:
        folder = f"data/batch=b{uuid.uuid4().hex}"
        if self.partition_by:
            # Few files in each partition; Spark splits those that would get too large.
            rows = rows.hint("rebalance", *[F.col(c) for c in self.partition_by])
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")
        return folder

    def append(self, rows: DataFrame) -> int:
        """Adds ``rows`` as one batch; returns how many. A batch without rows leaves the version as it is, but for the first."""
        version = self.version()
        folder = self._write(rows)
        count = self.spark.read.schema(rows.schema).parquet(f"{self.path}/{folder}").count()
        if count or not version:
            self._publish([*self.manifest(version)["folders"], folder], rows.schema, version + 1)
        return count

    def compact(self) -> None:
        """Rewrites all batches as one, with fewer files. Readers of the old folders aren't disturbed."""
        version = self.version()
        if len(self.manifest(version)["folders"]) > 1:
            rows = self.read()
            folder = self._write(rows)
            self._publish([folder], rows.schema, version + 1)


def merge_increment(table: StoredTable, batch: DataFrame, keys: list[str], order: list) -> int:
    """Adds the rows of ``batch`` whose ``keys`` the ``table`` doesn't have yet; returns how many.

    Nulls are values. Within the batch the first row by ``order`` counts; a stored row always stays, whatever its order.
    Only partitions that the batch touches are read, so the partition columns must follow from the keys.
    """
    new = first_per_key(batch, keys, order)
    stored = table.read()
    if stored is not None:
        for column in table.partition_by:
            values = [r[0] for r in batch.select(column).distinct().collect()]
            known = [v for v in values if v is not None]
            stored = stored.where(F.col(column).isin(known) | F.lit(None in values) & F.col(column).isNull() if known else F.col(column).isNull())
        seen = stored.select([F.col(k).alias(f"_seen_{i}") for i, k in enumerate(keys)])
        same = [F.col(k).eqNullSafe(F.col(f"_seen_{i}")) for i, k in enumerate(keys)]
        new = new.join(seen, same, "left_anti")
    return table.append(new)
