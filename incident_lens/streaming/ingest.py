"""Cleaning incident exports as they arrive.

The raw report files are read as a file stream.  Exact repeats are removed
by streaming deduplication on all raw columns, whose state lives in the
query's checkpoint, so a copy arriving in a later micro-batch is still
recognised.  Every other cleaning step is row-local, and the district lookup
is a stream-static broadcast join.  The Parquet sink and the checkpoint
together make the output exactly-once across stops and restarts.

The deduplication state holds one key per distinct report; for very large
streams run the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..operators import cleaning
from ..operators.cleaning import REPORT_COLUMNS
from ..sources.tables import RAW_REPORT_COLUMNS, read_table, table_path

STREAM_REPORT_COLUMNS = [c for c in REPORT_COLUMNS
                         if c not in ("null_date", "null_latitude", "null_longitude", "null_description",
                                      "null_district")]


def raw_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """Raw report files at ``path`` as a stream, a few files per micro-batch.

    ``path`` is normally a folder that export files land in.  When it names a
    single file, its folder is watched with a filter on that file name.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        parent = path.rstrip("/").rsplit("/", 1)[0] or "/"
        stream = reader.option("pathGlobFilter", name).parquet(parent)
    else:
        stream = reader.parquet(path)
    return stream.select(*RAW_REPORT_COLUMNS)


def clean_stream(stream: DataFrame, districts: DataFrame) -> DataFrame:
    """Streaming clean rows: global deduplication, then the row-local cleaning steps and the lookup."""
    distinct = stream.dropDuplicates(list(RAW_REPORT_COLUMNS))
    flagged = cleaning.name_numbered_districts(cleaning.flag_rows(distinct), districts)
    flagged = flagged.withColumn("district_ok", F.col("district_name").isNotNull())
    return cleaning.clean_from_flags(flagged, keep_order=False)


def run_clean_ingest(spark: SparkSession, source: str, districts: DataFrame, out: str, checkpoint: str,
                     files_per_batch: int = 1000) -> None:
    """Process every file available at ``source`` and append clean rows to ``out`` by category."""
    schema = spark.read.parquet(source).schema
    query = (clean_stream(raw_stream(spark, source, schema, files_per_batch), districts)
             .writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .partitionBy("category").outputMode("append").trigger(availableNow=True).start(out))
    query.awaitTermination()


def report_streams(stream: DataFrame, districts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two running aggregates: raw-row counters and the counters of distinct rows."""
    raw = stream.agg(F.count(F.lit(1)).alias("original_rows"),
                     F.count_if(is_blank(F.col("Description"))).alias("blank_descriptions"))
    distinct = stream.dropDuplicates(list(RAW_REPORT_COLUMNS))
    flagged = cleaning.name_numbered_districts(cleaning.flag_rows(distinct), districts)
    flagged = flagged.withColumn("district_ok", F.col("district_name").isNotNull())
    counts = flagged.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("ts").isNull()).alias("invalid_dates"),
        F.count_if(F.col("c_lat").isNull()).alias("invalid_latitude"),
        F.count_if(F.col("c_lon").isNull()).alias("invalid_longitude"),
        F.count_if(~F.col("coords_ok")).alias("invalid_coordinates"),
        F.count_if(F.col("placeholder")).alias("placeholder_time_rows"),
        F.count_if(~F.col("required_ok")).alias("dropped_required_rows"),
        F.count_if(F.col("required_ok") & ~F.col("district_ok")).alias("invalid_district_rows"),
        F.count_if(F.col("required_ok") & F.col("district_ok")).alias("clean_rows"))
    return raw, counts


def run_cleaning_report(spark: SparkSession, source: str, districts: DataFrame, out: str, checkpoint: str,
                        files_per_batch: int = 1000) -> None:
    """Keep both running aggregates of ``source`` up to date under ``out``.

    Each micro-batch of a complete-mode aggregate is the whole current
    state, so ``foreachBatch`` overwrites a one-row table; replaying a batch
    after a restart writes the same row again.
    """
    schema = spark.read.parquet(source).schema
    raw, counts = report_streams(raw_stream(spark, source, schema, files_per_batch), districts)
    queries = []
    for name, agg in (("raw", raw), ("distinct", counts)):
        target = f"{out}/{name}"

        def sink(batch: DataFrame, epoch: int, target=target) -> None:
            batch.coalesce(1).write.mode("overwrite").parquet(target)

        queries.append(agg.writeStream.outputMode("complete").foreachBatch(sink)
                       .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())
    for q in queries:
        q.awaitTermination()


def read_cleaning_report(spark: SparkSession, out: str) -> DataFrame:
    """The current report row from the two running aggregates."""
    raw = spark.read.parquet(f"{out}/raw")
    counts = spark.read.parquet(f"{out}/distinct")
    joined = raw.withColumn("_k", F.lit(1)).join(counts.withColumn("_k", F.lit(1)), "_k")
    return joined.select(
        F.col("original_rows").cast("bigint"),
        (F.col("original_rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        *[F.col(c).cast("bigint") for c in ("blank_descriptions", "invalid_dates", "invalid_latitude",
                                              "invalid_longitude", "invalid_coordinates",
                                              "placeholder_time_rows", "dropped_required_rows",
                                              "invalid_district_rows", "clean_rows")],
        (F.col("original_rows") - F.col("clean_rows")).cast("bigint").alias("removed_rows"))


def source_path(folder: str) -> str:
    return table_path(folder, "crime_reports")


def districts_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "districts")
