"""The district dimension and small-table joins.

Dimension tables are joined with a broadcast hash join only after their row
count has been checked against a bound; a larger table falls back to the
planner's choice (a shuffled join), so the plan stays correct however large
the dimension grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension or lookup table that is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``df`` holds at most ``limit`` rows, else return it unchanged."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast a table whose size is bounded by construction.

    Used for per-category or per-district summaries, whose row count is at
    most (categories x districts x a constant) and does not grow with the
    number of incidents.
    """
    return F.broadcast(df)


def district_table(districts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Districts ordered by number, each with its sorted community alias names."""
    alias_lists = (aliases.groupBy("district_name")
                   .agg(F.array_sort(F.collect_list("alias_name")).alias("aliases")))
    joined = districts.join(small(alias_lists), "district_name", "left")
    return (joined.select(
                F.row_number().over(_by_number()).cast("int").alias("position"),
                "district_no", "district_name",
                F.coalesce("aliases", F.array().cast("array<string>")).alias("aliases"))
            .orderBy("district_no"))


def _by_number():
    from pyspark.sql import Window
    return Window.orderBy("district_no")
