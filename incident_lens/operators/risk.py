"""Risk grading and forecast evaluation.

Thresholds and scores pool all feature rows of a category; both inputs are
per-category aggregates of bounded size, so the range lookup below is a
broadcast join on category with a range condition, not a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import risk_color
from ..functions.numbers import round_half_even
from .dimension import bounded

P_LOW = 0.33
P_HIGH = 0.66


def risk_thresholds(features: DataFrame) -> DataFrame:
    """Exact 33rd and 66th percentiles (linear interpolation) of monthly counts per category."""
    return features.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile(F.col("n").cast("double"), F.lit(P_LOW)).alias("p33"),
        F.percentile(F.col("n").cast("double"), F.lit(P_HIGH)).alias("p66"))


def count_ranges(features: DataFrame) -> DataFrame:
    """Cumulative share of monthly counts as ``[n, next_n)`` ranges per category."""
    hist = features.groupBy("category", "n").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("category").orderBy("n")
    cum = hist.select(
        "category", F.col("n").cast("double").alias("lo"),
        F.lead(F.col("n").cast("double")).over(w).alias("hi"),
        F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("at_or_below"),
        F.sum("k").over(Window.partitionBy("category")).alias("total"))
    return cum


def grade(predictions: DataFrame, thresholds: DataFrame, features: DataFrame,
          value_col: str = "p") -> DataFrame:
    """Add ``risk_level``, ``risk_score`` and ``color`` for the clamped prediction ``value_col``."""
    th = bounded(thresholds.select("category", "p33", "p66"))
    ranges = bounded(count_ranges(features)).alias("r")
    pred = predictions.alias("q")
    p = F.col("q." + value_col)
    cond = ((F.col("q.category") == F.col("r.category")) & (p >= F.col("r.lo"))
            & (F.col("r.hi").isNull() | (p < F.col("r.hi"))))
    scored = pred.join(ranges, cond, "left").select(
        "q.*", (F.coalesce(F.col("r.at_or_below") / F.col("r.total"), F.lit(0.0)) * 100.0).alias("_share"))
    graded = scored.join(th, "category", "left")
    level = (F.when(F.col(value_col) <= F.col("p33"), "LOW")
             .when(F.col(value_col) <= F.col("p66"), "MEDIUM").otherwise("HIGH"))
    return (graded.withColumn("risk_level", level)
            .withColumn("risk_score", round_half_even(F.col("_share"), 2))
            .withColumn("color", risk_color(F.col("risk_level")))
            .drop("_share", "p33", "p66"))


def regression_metrics(scored: DataFrame, keys: tuple[str, ...] = ("category", "model")) -> DataFrame:
    """MAE, RMSE and R² per category and model, unrounded and rounded (3, 3 and 4 places).

    R² is 0 with one test row; for constant actual counts it is 1 when
    every prediction is exact, else 0.
    """
    err = F.col("predicted") - F.col("n").cast("double")
    w = Window.partitionBy(*keys)
    with_mean = scored.select("*", F.avg(F.col("n").cast("double")).over(w).alias("_mean"))
    agg = with_mean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(err)).alias("mae_raw"),
        F.sqrt(F.avg(err * err)).alias("rmse_raw"),
        F.sum(err * err).alias("_ss_res"),
        F.sum((F.col("n") - F.col("_mean")) * (F.col("n") - F.col("_mean"))).alias("_ss_tot"))
    r2 = (F.when(F.col("test_rows") <= 1, F.lit(0.0))
          .when(F.col("_ss_tot") == 0, F.when(F.col("_ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot")))
    out = agg.withColumn("r2_raw", r2)
    return out.select(*keys, "test_rows",
                      round_half_even(F.col("mae_raw"), 3).alias("mae"),
                      round_half_even(F.col("rmse_raw"), 3).alias("rmse"),
                      round_half_even(F.col("r2_raw"), 4).alias("r2"),
                      "mae_raw", "rmse_raw", "r2_raw")


def select_model(scores: DataFrame, ensemble: str, model_order: list[str],
                 r2_slack: float = 0.005, rmse_slack: float = 0.02) -> DataFrame:
    """Best model (R², then RMSE, then MAE, then the fixed order) and the selected one.

    The ensemble is selected when its R² is within ``r2_slack`` of the best
    and its RMSE at most ``1 + rmse_slack`` times the best.
    """
    order_col = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    ranked = scores.select("*", F.row_number().over(
        Window.partitionBy("category").orderBy(F.col("r2_raw").desc(), F.col("rmse_raw").asc(),
                                               F.col("mae_raw").asc(), order_col.asc())).alias("_r"))
    best = ranked.filter(F.col("_r") == 1).select(
        "category", F.col("model").alias("best_model"), F.col("r2_raw").alias("best_r2"),
        F.col("rmse_raw").alias("best_rmse"))
    ens = scores.filter(F.col("model") == ensemble).select(
        "category", F.col("r2_raw").alias("ens_r2"), F.col("rmse_raw").alias("ens_rmse"))
    joined = best.join(ens, "category", "left")
    close = F.coalesce((F.col("best_r2") - F.col("ens_r2") <= r2_slack)
                       & (F.col("ens_rmse") <= (1.0 + rmse_slack) * F.col("best_rmse")), F.lit(False))
    return joined.select("category", "best_model",
                         F.when(close, F.lit(ensemble)).otherwise(F.col("best_model")).alias("selected_model"),
                         close.alias("ensemble_close"))
