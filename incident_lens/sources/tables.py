"""Reading the stored tables.

Every table lives in a folder as ``<name>.parquet`` (a file or a folder of
part files).  Raw report tables are read with two extra columns that record
their stored order, ``src_file`` and ``src_row``: the file path and the row
position inside the file.  Ordering by ``(src_file, src_row)`` reproduces the
order of the source table without any shuffle-dependent row ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import join_path

ORDER_COLS = ("src_file", "src_row")

RAW_REPORT_COLUMNS = (
    "ID", "Case_Number", "Date", "Block", "Description", "Location_Description",
    "Arrest", "Domestic", "Beat", "District", "Ward", "Latitude", "Longitude", "Updated_On",
)


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def with_source_order(df: DataFrame) -> DataFrame:
    """Add ``src_file`` and ``src_row`` from the Parquet scan's hidden metadata."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )


def read_reports(spark: SparkSession, folder: str, name: str = "crime_reports") -> DataFrame:
    """Read a raw report table with its stored order attached."""
    return with_source_order(read_table(spark, folder, name))


def require_columns(df: DataFrame, required) -> None:
    """Raise ValueError naming the required columns (sorted) that ``df`` lacks."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError("Missing required columns: " + ", ".join(missing))
