"""Descriptive analyses of clean incidents.

Each function takes the clean incident table (optionally with the stored
order columns ``src_file`` and ``src_row``) and returns a small result.  All
heavy work is a grouping with partial (map-side) aggregation, so a hot
category or district is reduced inside each task before any shuffle; the
rankings and joins after that run over aggregates whose size is bounded by
categories x districts x hours, which is why those are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import spatial_bin
from ..functions.numbers import round_half_even
from ..session import allow_group_limit
from ..sources.tables import ORDER_COLS
from .dimension import bounded


def _count():
    return F.count(F.lit(1)).alias("n")


def _table_order():
    return [F.col(c) for c in ORDER_COLS]


def dataset_summary(clean: DataFrame) -> DataFrame:
    """Rows, distinct categories, distinct districts and the covered date range."""
    return clean.agg(
        F.lit(True).alias("loaded"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("category").alias("crime_types"),
        F.count_distinct("district_name").alias("districts"),
        F.to_date(F.min("ts")).alias("date_min"),
        F.to_date(F.max("ts")).alias("date_max"),
    )


def category_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("category").agg(_count())


def category_list(clean: DataFrame) -> DataFrame:
    """Distinct categories ranked in code point order (Spark compares UTF-8 bytes)."""
    cats = clean.select("category").distinct()
    return (cats.select(F.row_number().over(Window.orderBy("category")).cast("int").alias("position"), "category")
            .orderBy("position"))


def preview_rows(clean: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` clean rows in source-table order (a top-k, not a full sort)."""
    cols = ["ts", "category", "district", "district_name", "latitude", "longitude", "hour", "month"]
    first = clean.orderBy(*_table_order()).limit(k)
    return (first.select(F.row_number().over(Window.orderBy(*_table_order())).cast("int").alias("seq"), *cols)
            .orderBy("seq"))


def top_categories(clean: DataFrame, k: int = 20) -> DataFrame:
    """Categories by incident count, largest first, ties by name; at most ``k``."""
    counts = category_counts(clean)
    order = [F.col("n").desc(), F.col("category").asc()]
    top = counts.orderBy(*order).limit(k)
    return (top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category", "n")
            .orderBy("rank"))


def category_share(top: DataFrame, keep: int = 7) -> DataFrame:
    """Share chart: the ``keep`` largest of ``top`` and the rest folded into 'Other'."""
    labelled = top.select(
        F.when(F.col("rank") <= keep, F.col("rank")).otherwise(F.lit(keep + 1)).alias("slice"),
        F.when(F.col("rank") <= keep, F.col("category")).otherwise(F.lit("Other")).alias("label"),
        "n")
    slices = labelled.groupBy("slice", "label").agg(F.sum("n").cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    running = F.sum("n").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0))
    return (slices.select(F.col("slice").cast("int"), "label", "n",
                          (F.lit(100.0) * F.col("n") / total).alias("pct"),
                          running.cast("bigint").alias("cum_n"))
            .orderBy("slice"))


def hour_counts(clean: DataFrame) -> DataFrame:
    """Incidents per category and hour (hours with incidents only)."""
    return clean.groupBy("category", "hour").agg(_count())


def hourly_counts(clean: DataFrame) -> DataFrame:
    """24 zero-filled rows overall (category null) and per category."""
    per = hour_counts(clean)
    overall = (per.groupBy("hour").agg(F.sum("n").alias("n"))
               .select(F.lit(None).cast("string").alias("category"), "hour", "n"))
    counts = per.unionByName(overall).alias("c")
    everything = clean.sparkSession.range(1).select(F.lit(None).cast("string").alias("category"))
    spine = (per.select("category").distinct().unionByName(everything)
             .select("category", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))).alias("s")
    cond = F.col("s.category").eqNullSafe(F.col("c.category")) & (F.col("s.hour") == F.col("c.hour"))
    joined = spine.join(counts, cond, "left")
    return (joined.select(F.col("s.category").alias("category"), F.col("s.hour").cast("int").alias("hour"),
                          F.coalesce(F.col("c.n"), F.lit(0)).cast("bigint").alias("n"))
            .orderBy(F.col("category").asc_nulls_first(), "hour"))


def district_counts(clean: DataFrame) -> DataFrame:
    """Incidents per district, largest first, ties by name, no limit."""
    counts = clean.groupBy("district_name").agg(_count())
    order = [F.col("n").desc(), F.col("district_name").asc()]
    return (counts.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "district_name", "n")
            .orderBy("rank"))


def peak_hours(clean: DataFrame, per_hour: DataFrame | None = None) -> DataFrame:
    """Each category's busiest hour (earliest on a tie), its count and the category size."""
    per = per_hour if per_hour is not None else hour_counts(clean)
    return per.groupBy("category").agg(
        F.min_by("hour", F.struct(-F.col("n"), F.col("hour"))).cast("int").alias("peak_hour"),
        F.max("n").alias("n"),
        F.sum("n").cast("bigint").alias("records"),
    )


def _top_k(counts: DataFrame, partition: list[str], k: int, name_col: str = "district_name") -> DataFrame:
    order = Window.partitionBy(*partition).orderBy(F.col("n").desc(), F.col(name_col).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def district_counts_by_category(clean: DataFrame) -> DataFrame:
    return clean.groupBy("category", "district_name").agg(_count())


def top_districts(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest districts per category over all hours."""
    top = _top_k(district_counts_by_category(clean), ["category"], k)
    return top.select("category", "rank", "district_name", "n").orderBy("category", "rank")


def top_districts_at_peak_hour(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest districts per category at the category's peak hour."""
    cells = clean.groupBy("category", "hour", "district_name").agg(_count())
    peaks = bounded(peak_hours(clean).select("category", F.col("peak_hour").alias("hour")))
    at_peak = cells.join(peaks, ["category", "hour"], "left_semi")
    top = _top_k(at_peak, ["category"], k)
    return top.select("category", F.col("hour").cast("int"), "rank", "district_name", "n").orderBy("category", "rank")


def district_centroids(clean: DataFrame) -> DataFrame:
    """Per category and district: incident count and mean coordinates over incident rows."""
    return clean.groupBy("category", "district_name").agg(
        _count(), F.avg("latitude").alias("avg_lat"), F.avg("longitude").alias("avg_lon"))


def busiest_district(slice_counts: DataFrame, partition: list[str]) -> DataFrame:
    """Per ``partition``: the district with most rows (ties by name), its count, total and share."""
    w = Window.partitionBy(*partition)
    ranked = slice_counts.select(
        "*",
        F.sum("n").over(w).alias("total"),
        F.row_number().over(w.orderBy(F.col("n").desc(), F.col("district_name").asc())).alias("_r"))
    top = ranked.filter(F.col("_r") == 1).drop("_r")
    return top.withColumn("pct", round_half_even(F.lit(100.0) * F.col("n") / F.col("total"), 2))


def highest_risk_districts(clean: DataFrame) -> DataFrame:
    """Each category's busiest district with its number, count, share and mean location."""
    counts = clean.groupBy("category", "district_name").agg(
        _count(), F.max("district").alias("district_no"),
        F.avg("latitude").alias("avg_latitude"), F.avg("longitude").alias("avg_longitude"))
    top = busiest_district(counts, ["category"])
    return top.select("category", "district_no", "district_name", "n", F.col("total").cast("bigint"), "pct",
                      "avg_latitude", "avg_longitude").orderBy("category")


def map_points(clean: DataFrame, k: int = 5000) -> DataFrame:
    """Per category the first ``k`` rows in table order ('all') and the first ``k`` at the peak hour ('peak').

    ``row_number() <= k`` over a category partition is planned as a window
    group limit, which keeps only ``k`` rows per category inside each task
    before the shuffle, so a hot category never reaches one task whole.
    """
    allow_group_limit(clean.sparkSession, k)
    cols = ["latitude", "longitude", "district_name", "hour"]
    base = clean.select("category", *cols, *ORDER_COLS)
    peaks = bounded(peak_hours(clean).select("category", F.col("peak_hour").alias("hour")))
    at_peak = base.join(peaks, ["category", "hour"], "left_semi")
    w = Window.partitionBy("category").orderBy(*_table_order())

    def first_k(df, layer):
        ranked = df.withColumn("seq", F.row_number().over(w))
        return ranked.filter(F.col("seq") <= k).select(
            "category", F.lit(layer).alias("layer"), F.col("seq").cast("int"), *cols)

    return first_k(base, "all").unionByName(first_k(at_peak, "peak"))


def map_extent(clean: DataFrame) -> DataFrame:
    """Bounding box and unweighted centre of every category's points."""
    return clean.groupBy("category").agg(
        _count(),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
        F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"),
    ).orderBy("category")


def density_grid(clean: DataFrame, decimals: int = 2, weight: float = 0.62) -> DataFrame:
    """Incidents per grid cell, per category, for each hour and for the whole day (hour null)."""
    cells = clean.select("category", "hour", spatial_bin(F.col("latitude"), decimals).alias("lat_bin"),
                         spatial_bin(F.col("longitude"), decimals).alias("lon_bin"))
    hourly = cells.groupBy("category", "hour", "lat_bin", "lon_bin").agg(_count())
    all_day = (hourly.groupBy("category", "lat_bin", "lon_bin").agg(F.sum("n").cast("bigint").alias("n"))
               .select("category", F.lit(None).cast("int").alias("hour"), "lat_bin", "lon_bin", "n"))
    out = hourly.select("category", F.col("hour").cast("int"), "lat_bin", "lon_bin", "n").unionByName(all_day)
    return out.withColumn("weight", F.lit(weight) * F.col("n"))


def weighted_cells(points: DataFrame, decimals: int = 2) -> DataFrame:
    """Points and the sum of their weights per category, layer and map cell; points at latitude or longitude 0 have no real place."""
    placed = points.filter((F.col("latitude") != 0) & (F.col("longitude") != 0))
    return placed.groupBy("category", "layer", spatial_bin(F.col("latitude"), decimals).alias("lat_bin"),
                          spatial_bin(F.col("longitude"), decimals).alias("lon_bin")).agg(F.count(F.lit(1)).alias("points"), F.sum("weight").alias("weight"))


def category_dashboard(clean: DataFrame) -> DataFrame:
    """One overview row per category: size, share, span, peak hour, spread and busiest district."""
    per_cat = clean.groupBy("category").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("district_name").alias("districts"),
        F.count_distinct(F.year("ts"), F.month("ts")).alias("months"))
    total = F.sum("records").over(Window.partitionBy(F.lit(1)))
    per_cat = per_cat.withColumn("share_pct", round_half_even(F.lit(100.0) * F.col("records") / total, 2))
    peaks = peak_hours(clean).select("category", "peak_hour", F.col("n").alias("peak_n"))
    top = busiest_district(district_counts_by_category(clean), ["category"]).select(
        "category", F.col("district_name").alias("top_district_name"), F.col("n").alias("top_n"),
        F.col("pct").alias("top_pct"))
    out = per_cat.join(peaks, "category").join(top, "category")
    return out.select("category", "records", "share_pct", "first_ts", "last_ts", "districts", "months",
                      "peak_hour", "peak_n", "top_district_name", "top_n", "top_pct").orderBy("category")


def select_incidents(clean: DataFrame, category: str | None = None, hour: int | None = None) -> DataFrame:
    """The exact-match slice of one category (and optionally one hour).

    Without a category, the category of the first clean row in table order is
    used.  The category filter prunes the stored table's partitions.
    """
    if category is None:
        first = clean.orderBy(*_table_order()).limit(1).select("category").scalar()
        out = clean.filter(F.col("category") == first)
    else:
        out = clean.filter(F.col("category") == F.lit(category))
    if hour is not None:
        out = out.filter(F.col("hour") == F.lit(int(hour)))
    return out


def area_patterns(clean: DataFrame) -> DataFrame:
    """Per category and district, beat and ward: size, arrest, domestic and weekend shares, peak hour and top place.

    The incidents are counted once per area, hour and place; everything else
    comes from those counts.  Rows without an area are left out of its level.
    """
    levels = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(c).cast("bigint").alias("area"))
        for level, c in (("district", "district"), ("beat", "Beat"), ("ward", "Ward"))]))
    by = ["category", "level", "area"]
    weekend = F.dayofweek("ts").isin(1, 7)
    cells = (clean.select("category", levels.alias("of"), "hour", F.col("Location_Description").alias("place"),
                          "Arrest", "Domestic", weekend.alias("weekend"))
             .select("category", "of.*", "hour", "place", "Arrest", "Domestic", "weekend").filter("area is not null")
             .groupBy(*by, "hour", "place")
             .agg(_count(), *[F.count_if(c).alias(c) for c in ("Arrest", "Domestic", "weekend")]))

    def most(column: str) -> DataFrame:
        """The value with most rows, the first in order on ties."""
        counts = cells.filter(F.col(column).isNotNull()).groupBy(*by, column).agg(F.sum("n").alias("n"))
        return counts.groupBy(*by).agg(F.min(F.struct(-F.col("n"), F.col(column)))[column].alias(f"top_{column}"))

    shares = cells.groupBy(*by).agg(F.sum("n").alias("n"), *[
        (100 * F.sum(c) / F.sum("n")).alias(f"{c.lower()}_pct") for c in ("Arrest", "Domestic", "weekend")])
    return (shares.join(most("hour"), by, "left").join(most("place"), by, "left")
            .select(*by, "n", "arrest_pct", "domestic_pct", "weekend_pct", F.col("top_hour").alias("peak_hour"), "top_place"))
