"""Tables kept as numbered versions, one per micro-batch.

A micro-batch writes version ``batch_id`` of a table by overwriting its own
folder; Spark marks a finished folder with ``_SUCCESS``.  Readers take the
highest finished version.  Replaying a batch rewrites the same version from
the same inputs, so a table never counts a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_WIDTH = 12


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_path(root: str, version: int) -> str:
    return f"{root}/v-{version:0{_WIDTH}d}"


def finished_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of the table at ``root`` whose write finished."""
    jpath, fs = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v-") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def latest(spark: SparkSession, root: str, before: int | None = None, schema: str | None = None) -> DataFrame | None:
    """The newest finished version (optionally older than ``before``), or None."""
    versions = [v for v in finished_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output in an append-only table."""
    return f"{root}/batch-{batch_id:0{_WIDTH}d}"


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All finished micro-batch folders of an append-only table."""
    return spark.read.schema(schema).parquet(f"{root}/batch-*")
