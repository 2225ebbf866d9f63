"""Monthly district series and the forecasting features derived from them.

Incidents reduce to one row per (category, district, year, month) before any
window runs, so every window here is partitioned by category and district
over at most (months of history) rows, whatever the incident volume.

The features follow the forecasting model's definition on purpose: the
three-month moving average and the growth rate include the month being
predicted, and the first month's missing lag is filled with the mean of the
district's lags.  Scores computed on these features therefore overstate
true forecast skill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import month_cos, month_sin, quarter_of
from .dimension import bounded

FEATURES = ("year", "month", "month_sin", "month_cos", "quarter", "prev_month_crime",
            "ma3_crime", "growth_rate", "avg_lat", "avg_lon", "district_code")

MIN_MONTHLY_ROWS = 12
MIN_FEATURE_ROWS = 10

MONTHLY_TOO_SMALL = "Need at least 12 district-month records to train hotspot prediction models."
FEATURES_TOO_SMALL = "Not enough engineered records for regression training."


def _district_window():
    return Window.partitionBy("category", "district_name").orderBy("year", "month")


def monthly_series(clean: DataFrame) -> DataFrame:
    """Observed months per category and district: count and mean coordinates; gaps stay absent."""
    return (clean.groupBy("category", "district_name",
                          F.year("ts").cast("int").alias("year"), F.month("ts").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("latitude").alias("avg_lat"),
                 F.avg("longitude").alias("avg_lon")))


def district_codes(monthly: DataFrame) -> DataFrame:
    """Zero-based alphabetical rank of each district among its category's districts."""
    names = monthly.select("category", "district_name").distinct()
    rank = F.dense_rank().over(Window.partitionBy("category").orderBy("district_name")) - 1
    return names.select("category", "district_name", rank.cast("int").alias("district_code"))


def forecast_features(monthly: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The eleven features and the target count for every observed district-month."""
    codes = codes if codes is not None else district_codes(monthly)
    w = _district_window()
    prev = F.lag("n").over(w).cast("double")
    base = monthly.select(
        "*", prev.alias("prev"),
        F.avg(F.col("n").cast("double")).over(w.rowsBetween(-2, 0)).alias("ma3_crime"))
    filled = base.select(
        "*",
        F.coalesce(F.col("prev"), F.avg("prev").over(Window.partitionBy("category", "district_name")))
        .alias("prev_month_crime"),
        F.coalesce(F.try_divide(F.col("n").cast("double"), F.col("prev")) - 1.0, F.lit(0.0)).alias("growth_rate"))
    kept = filled.filter(F.col("prev_month_crime").isNotNull())
    with_codes = kept.join(bounded(codes), ["category", "district_name"])
    return with_codes.select(
        "category", "district_name", "year", "month", "n",
        month_sin(F.col("month")).alias("month_sin"), month_cos(F.col("month")).alias("month_cos"),
        quarter_of(F.col("month")).alias("quarter"), "prev_month_crime", "ma3_crime", "growth_rate",
        "avg_lat", "avg_lon", "district_code")


def latest_state(monthly: DataFrame) -> DataFrame:
    """Per district: months observed, the latest month and count, mean of the last three, last growth."""
    recent = Window.partitionBy("category", "district_name").orderBy(F.col("year").desc(), F.col("month").desc())
    ranked = monthly.select("category", "district_name", "year", "month", "n", F.row_number().over(recent).alias("r"))
    return ranked.groupBy("category", "district_name").agg(
        F.count(F.lit(1)).alias("months"),
        F.max(F.when(F.col("r") == 1, F.col("year"))).cast("int").alias("last_year"),
        F.max(F.when(F.col("r") == 1, F.col("month"))).cast("int").alias("last_month"),
        F.max(F.when(F.col("r") == 1, F.col("n"))).cast("bigint").alias("last_n"),
        F.avg(F.when(F.col("r") <= 3, F.col("n").cast("double"))).alias("ma3_last"),
        F.coalesce(
            F.try_divide(F.max(F.when(F.col("r") == 1, F.col("n"))) - F.max(F.when(F.col("r") == 2, F.col("n"))),
                         F.max(F.when(F.col("r") == 2, F.col("n"))).cast("double")),
            F.lit(0.0)).alias("growth_last"),
    )


def chronological_split(features: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Order each category's rows by (year, month, district) and mark the first share 'train'."""
    order = Window.partitionBy("category").orderBy("year", "month", "district_name")
    seq = F.row_number().over(order)
    total = F.count(F.lit(1)).over(Window.partitionBy("category"))
    marked = features.select("*", seq.alias("seq"), total.alias("_n"))
    cut = F.greatest(F.floor(F.col("_n") * F.lit(train_share)), F.lit(1))
    cut = F.when(cut >= F.col("_n"), F.col("_n") - 1).otherwise(cut)
    return (marked.withColumn("side", F.when(F.col("seq") <= cut, "train").otherwise("test"))
            .withColumn("seq", F.col("seq").cast("int")).drop("_n"))


def trainable_categories(monthly: DataFrame, features: DataFrame) -> DataFrame:
    """Per category: row counts and the training error, null when the category can be trained."""
    m = monthly.groupBy("category").agg(F.count(F.lit(1)).alias("monthly_rows"))
    f = features.groupBy("category").agg(F.count(F.lit(1)).alias("feature_rows"))
    out = m.join(f, "category", "left").fillna(0, ["feature_rows"])
    error = (F.when(F.col("monthly_rows") < MIN_MONTHLY_ROWS, F.lit(MONTHLY_TOO_SMALL))
             .when(F.col("feature_rows") < MIN_FEATURE_ROWS, F.lit(FEATURES_TOO_SMALL)))
    return out.withColumn("error", error)


def feature_scaling(split: DataFrame, trainable: DataFrame) -> DataFrame:
    """Training-side mean and population deviation (1 when 0) of each feature, per trainable category."""
    ok = bounded(trainable.filter(F.col("error").isNull()).select("category"))
    train = split.filter(F.col("side") == "train").join(ok, "category", "left_semi")
    long = train.select("category", *[F.col(c).cast("double").alias(c) for c in FEATURES]) \
        .unpivot(["category"], list(FEATURES), "feature", "x")
    stats = long.groupBy("category", "feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    return stats.select("category", "feature", "mean",
                        F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"))


def scaled_features(rows: DataFrame, scaling: DataFrame) -> DataFrame:
    """Add ``z_<feature>`` columns scaled with the per-category mean and scale."""
    wide = scaling.groupBy("category").pivot("feature", list(FEATURES)).agg(
        F.first(F.struct("mean", "scale")))
    joined = rows.join(bounded(wide.select("category", *[F.col(c).alias("s_" + c) for c in FEATURES])), "category")
    z = [((F.col(c).cast("double") - F.col(f"s_{c}.mean")) / F.col(f"s_{c}.scale")).alias("z_" + c) for c in FEATURES]
    return joined.select(*rows.columns, *z)


def forecast_targets(monthly: DataFrame) -> DataFrame:
    """Per category the default target period: the month of its latest incident, one year on."""
    last = monthly.groupBy("category").agg(F.max(F.struct("year", "month")).alias("last"))
    return last.select("category", (F.col("last.year") + 1).cast("int").alias("year"),
                       F.col("last.month").cast("int").alias("month"))


def target_features(state: DataFrame, centroids: DataFrame, codes: DataFrame, targets: DataFrame) -> DataFrame:
    """One feature row per district and target period, built from the latest state (not recursive)."""
    rows = (targets.join(bounded(state), "category")  # callers may ask for any number of periods
            .join(bounded(centroids.select("category", "district_name", "avg_lat", "avg_lon")),
                  ["category", "district_name"], "left")
            .join(bounded(codes), ["category", "district_name"], "left"))
    return rows.select(
        "category", "district_name", "year", "month",
        month_sin(F.col("month")).alias("month_sin"), month_cos(F.col("month")).alias("month_cos"),
        quarter_of(F.col("month")).alias("quarter"),
        F.col("last_n").cast("double").alias("prev_month_crime"), F.col("ma3_last").alias("ma3_crime"),
        F.col("growth_last").alias("growth_rate"), "avg_lat", "avg_lon", "district_code")
