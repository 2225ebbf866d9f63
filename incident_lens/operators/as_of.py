"""As-of joins: the state that was in force at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of(events: DataFrame, event_time: str, states: DataFrame, state_time: str, *ties: str) -> DataFrame:
    """``events`` with the latest row of ``states`` that began at or before each event, as struct ``state``.

    Of states that began at the same time the one with the largest ``ties`` columns counts.  Events without a time or
    without an earlier state have a null ``state``.  Both tables are cut by days, so each task orders one day's rows; what
    was in force at the start of a day comes from a table with one row per day.
    """
    def day(time: Column) -> Column:
        return F.to_date(time)

    state = F.struct(*[F.col(f"`{c}`") for c in states.columns])
    begins = states.filter(F.col(state_time).isNotNull()).select(F.col(state_time).alias("_at"), F.struct(*ties, F.lit(0)).alias("_tie"), state.alias("state"))
    daily = begins.groupBy(day(F.col("_at")).alias("_day")).agg(F.max_by("state", F.struct("_at", "_tie")).alias("_last"))
    # One row per day: the whole table is a few thousand rows at most.
    valid = daily.select(F.col("_day").alias("_from"), F.lead("_day").over(Window.orderBy("_day")).alias("_until"), "_last")

    event = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    rows = events.select(F.col(event_time).alias("_at"), event.alias("_event"))
    both = rows.withColumn("_tie", F.lit(None)).unionByName(begins, allowMissingColumns=True).withColumn("_day", day(F.col("_at")))
    # At equal times states come before events.
    order = Window.partitionBy("_day").orderBy("_at", F.col("_event").isNotNull(), "_tie").rowsBetween(Window.unboundedPreceding, 0)
    found = both.select("_day", "_event", F.last("state", ignorenulls=True).over(order).alias("_today")).filter(F.col("_event").isNotNull())
    joined = found.join(F.broadcast(valid), (F.col("_day") > F.col("_from")) & (F.col("_until").isNull() | (F.col("_day") <= F.col("_until"))), "left")
    return joined.select("_event.*", F.coalesce("_today", "_last").alias("state"))
