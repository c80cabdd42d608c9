"""Writing stage outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Overwrite a stage's output table.

    CSV cannot hold nested values, so arrays and structs are written as JSON
    text there; Parquet keeps the real types.
    """
    if fmt == "csv":
        for field in df.schema.fields:
            if isinstance(field.dataType, (ArrayType, MapType, StructType)):
                df = df.withColumn(field.name, F.to_json(field.name))
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_documents(df: DataFrame, path: str, by: str) -> None:
    """Per-key results (per article, per topic) as one folder per key value."""
    write_table(df, path, partition_by=[by])


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
