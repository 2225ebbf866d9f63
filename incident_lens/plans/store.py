"""The stored clean incident table and what is derived from it.

Cleaning needs every raw column (exact repeats are judged on all of them),
so it runs once per version of the raw input and its result is written as a
Parquet table partitioned by category.  Analyses then read only the columns
they need, and a category filter prunes whole partitions.

A version is named by a fingerprint of the input files (path, length,
modification time) computed on the executors.  A new upload or export gives
a new fingerprint and so a new current table; forecasters saved under the
previous version are no longer found, which discards them without deleting
anything.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from ..operators.cleaning import clean_from_flags, flag_reports, report_from_flags
from ..session import join_path, workspace_root
from ..sources.tables import read_reports, read_table, table_path

CLEAN_SCHEMA = StructType([
    StructField("ID", LongType()),
    StructField("Case_Number", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("district", LongType()),
    StructField("district_name", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("hour", IntegerType()),
    StructField("month", IntegerType()),
    StructField("Block", StringType()),
    StructField("Location_Description", StringType()),
    StructField("Arrest", BooleanType()),
    StructField("Domestic", BooleanType()),
    StructField("Beat", IntegerType()),
    StructField("Ward", IntegerType()),
    StructField("Updated_On", TimestampNTZType()),
    StructField("src_file", StringType()),
    StructField("src_row", LongType()),
    StructField("category", StringType()),
])

# Layout of the stored tables.  It is part of every stored path, so tables
# written by an older layout are never read back by newer code.
STORE_LAYOUT = "layout-4"


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A hash of the listing (path, length, modification time) of the given files or folders."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(paths).select("path", "length", "modificationTime"))
    row = listing.agg(
        F.coalesce(F.sum(F.xxhash64("path", "length", "modificationTime") % F.lit(1 << 40)), F.lit(0)).alias("h"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return f"{int(row['n'])}x{int(row['h']) & ((1 << 62) - 1):x}"


class IncidentStore:
    """Versioned clean incident tables under the session's shared working folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = join_path(root or workspace_root(spark), "incident_lens", STORE_LAYOUT)

    # -- versions -----------------------------------------------------------
    def version(self, folder: str, source: str, extra: tuple[str, ...]) -> str:
        paths = [table_path(folder, source)] + [table_path(folder, name) for name in extra]
        return f"{source}-{files_fingerprint(self.spark, paths)}"

    def version_path(self, version: str, *parts: str) -> str:
        return join_path(self.root, version, *parts)

    # -- cleaning -----------------------------------------------------------
    def exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).schema
            return True
        except AnalysisException:
            return False

    def publish(self, flagged: DataFrame, version: str) -> None:
        """Write the clean table and its report for one version of the input.

        All distinct rows are stored with their flags first, so that a lost executor repeats no cleaning.  The report is
        written last and marks the version as complete.  An input with no surviving row raises an error.
        """
        path = self.version_path(version, "flagged")
        flagged.write.mode("overwrite").parquet(path)
        flagged = self.spark.read.parquet(path)
        report = report_from_flags(flagged).withColumn("version", F.lit(version))
        report_row = report.first()
        if report_row["clean_rows"] == 0:
            raise ValueError("No usable rows remained after cleaning. Check Date, Latitude, "
                             "Longitude, Description, and District values.")
        clean = clean_from_flags(flagged)
        (clean.hint("rebalance", "category").write.mode("overwrite")
         .partitionBy("category").parquet(self.version_path(version, "clean")))
        self.spark.createDataFrame([report_row.asDict()], report.schema).coalesce(1) \
            .write.mode("overwrite").parquet(self.version_path(version, "report"))

    def ensure(self, folder: str, source: str = "crime_reports") -> str:
        """Clean ``source`` of ``folder`` unless its current version is already stored."""
        extra = ("districts", "district_aliases") if source == "crime_reports_named" else ("districts",)
        version = self.version(folder, source, extra)
        if not self.exists(self.version_path(version, "report")):
            raw = read_reports(self.spark, folder, source)
            districts = read_table(self.spark, folder, "districts")
            aliases = read_table(self.spark, folder, "district_aliases") if source == "crime_reports_named" else None
            self.publish(flag_reports(raw, districts, aliases), version)
        return version

    def clean_table(self, folder: str, source: str = "crime_reports") -> DataFrame:
        """The stored clean incidents, with ``src_file`` and ``src_row`` for table order."""
        version = self.ensure(folder, source)
        return self.spark.read.schema(CLEAN_SCHEMA).parquet(self.version_path(version, "clean"))

    def flagged(self, folder: str, source: str = "crime_reports") -> DataFrame:
        """Every distinct report with its cleaning flags, the rejected ones included."""
        return self.spark.read.parquet(self.version_path(self.ensure(folder, source), "flagged"))

    def report(self, folder: str, source: str = "crime_reports") -> DataFrame:
        version = self.ensure(folder, source)
        return self.spark.read.parquet(self.version_path(version, "report"))
