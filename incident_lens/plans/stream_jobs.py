"""Streaming jobs over the raw report files of a folder.

Outputs and checkpoints live under the shared working folder, in one place
per source folder, so running a job again after more files have arrived reads
only the new ones.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import CLEAN_COLUMNS
from ..session import join_path
from ..streaming import ingest
from .store import CLEAN_SCHEMA, IncidentStore


def _root(spark: SparkSession, folder: str, name: str) -> str:
    """Where a stream over the report files of ``folder`` keeps its output and checkpoint.

    A stream takes each file once.  If a file that it has taken was replaced or removed since, the output no longer matches
    the files, and a new place is started.
    """
    store, source = IncidentStore(spark), ingest.source_path(folder)
    base = join_path(store.root, "streams", sha256(source.encode()).hexdigest()[:24], name)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
             .select("path", "length", "modificationTime"))
    number = 0
    while store.exists(f"{base}/{number + 1}/files"):
        number += 1
    taken = spark.read.parquet(f"{base}/{number}/files") if store.exists(f"{base}/{number}/files") else files.limit(0)
    if not taken.join(files, files.columns, "left_anti").isEmpty():
        number, taken = number + 1, files.limit(0)
    # Noted before the stream starts, so that a file replaced after a failure is noticed too.
    files.join(taken, files.columns, "left_anti").write.mode("append").parquet(f"{base}/{number}/files")
    return f"{base}/{number}"


def stream_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the report files as a stream and return the resulting clean table."""
    root = _root(spark, folder, "clean_ingest")
    ingest.run_clean_ingest(spark, ingest.source_path(folder), ingest.districts_of(spark, folder),
                            f"{root}/table", f"{root}/checkpoint")
    schema = CLEAN_SCHEMA
    fields = [f for f in schema.fields if f.name not in ("src_file", "src_row")]
    from pyspark.sql.types import StructType
    return spark.read.schema(StructType(fields)).parquet(f"{root}/table").select(*CLEAN_COLUMNS)


def stream_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Running cleaning counters of the report stream; after the last file they equal the batch report."""
    root = _root(spark, folder, "cleaning_report")
    ingest.run_cleaning_report(spark, ingest.source_path(folder), ingest.districts_of(spark, folder),
                               f"{root}/state", f"{root}/checkpoint")
    return ingest.read_cleaning_report(spark, f"{root}/state")
