"""Result sinks: JSON Lines records with explicit nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines: every field present, nulls written as null, NaN never written.

    Doubles that are NaN or infinite are written as null; timestamps without
    a zone use ``yyyy-MM-ddTHH:mm:ss``.
    """
    cols = []
    for field in df.schema.fields:
        name = field.name
        if field.dataType.typeName() in ("double", "float"):
            c = F.col(name)
            cols.append(F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), None).otherwise(c).alias(name))
        else:
            cols.append(F.col(name))
    (df.select(*cols).write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss")
     .json(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written lines as a one-column table ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))
