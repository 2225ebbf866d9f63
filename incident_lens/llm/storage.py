"""Intermediate tables in the shared folder, which cut lineage and outlive executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import join_path, workspace_root


#: Folders named by this process, the only ones that it may delete.
_own: set[str] = set()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own under the session's shared folder."""
    path = join_path(workspace_root(spark), "llm", f"{name}-{uuid.uuid4().hex}")
    _own.add(path)
    return path


def stored(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    Spark deletes the shuffle files of a job once the driver's garbage collector has found its plan
    unused, which can take half an hour.  Asking for a collection frees those disks between stages.
    It comes after the small job that reads the schema: until then Spark still holds the last plan.
    """
    spark = df.sparkSession
    df.write.parquet(path, compression=compression)
    table = spark.read.parquet(path)
    spark._jvm.System.gc()
    return table


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a folder of its own and read it back."""
    return stored(df, new_folder(df.sparkSession, name), compression)


def removed(spark: SparkSession, path: str) -> None:
    """Delete a folder from ``new_folder`` once nothing reads it any more, which frees shared storage during long jobs."""
    if path not in _own:
        raise ValueError(f"Not a folder of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
