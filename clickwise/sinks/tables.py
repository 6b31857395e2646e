"""Table writers with re-runnable semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> str:
    """Write ``df`` as Parquet at ``path``.

    By default the write refuses an existing ``path``, so nothing already
    there is removed; a caller who wants a rerun to replace the table passes
    ``mode="overwrite"``.  Spark commits a job's files only when every task
    has succeeded, so a stopped run never leaves a half table behind as if
    it were complete.

    With ``cluster_by`` the rows are first range partitioned by the folder
    columns and then ``cluster_by``: each task writes a contiguous run of
    keys, so a folder gets a few files of even size instead of one small
    file from every task, and a large folder is still spread over many tasks.
    """
    if cluster_by:
        df = df.repartitionByRange(*partition_by, *cluster_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Other partitions under ``path`` are left untouched, so one day can be
    recomputed without rewriting the rest.  Calling this is the request to
    replace those partitions.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def read_written(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a table written by this module; a schema keeps partition values as typed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
