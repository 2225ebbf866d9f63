"""Exporting the clean incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import CLEAN_COLUMNS
from ..sources.sinks import read_lines, write_json_records
from .store import IncidentStore


def export_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean incidents as JSON Lines with explicit nulls and return the written lines."""
    store = IncidentStore(spark)
    version = store.ensure(folder)
    path = store.version_path(version, "export", "json")
    write_json_records(store.clean_table(folder).select(*CLEAN_COLUMNS), path)
    return read_lines(spark, path)
