"""Monthly hotspot forecasting jobs.

``ForecastRun`` reduces the stored clean table to the monthly district
series once per clean-table version and writes it, with the forecasting
features and side tables (codes, latest state, centroids, thresholds), under
that version.  Training evaluates the three member regressors and their
average on the chronological test rows, selects a model per category, refits
every successful model on all feature rows and saves the fitted models, so
later forecasts score without refitting until the clean table changes.
"""

from __future__ import annotations

import re
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import month_name, period_label
from ..functions.numbers import round_half_even
from ..operators import describe, regress, risk, series
from ..operators.backtest import rolling_forecasts
from ..operators.dimension import bounded, small
from ..sources.tables import read_table
from .store import IncidentStore

_RUNS: dict[str, "ForecastRun"] = {}
_LOCK = threading.Lock()

KEYS = ["category", "district_name", "year", "month"]
NOT_FITTED = "The model could not be fitted."
#: Names of models that are no longer offered; who asks for one gets the selected model.
HIDDEN_MODELS = re.compile("random forest|gradient boost|mlp", re.IGNORECASE)
#: The runs in which every regressor is fitted: on the training rows and on all rows.
SCORED, REFITTED = "scored", "refitted"
ALL_FAILED = "All regression models failed during training."


def _union(parts: list[DataFrame]) -> DataFrame | None:
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ForecastRun:
    """Series, features, fitted forecasters and side tables of one clean-table version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = IncidentStore(spark)
        self.version = self.store.ensure(folder)
        self.clean = self.store.clean_table(folder)
        self.monthly = self.table("monthly", lambda: series.monthly_series(self.clean))
        self.codes = self.table("codes", lambda: series.district_codes(self.monthly))
        self.features = self.table("features", lambda: series.forecast_features(self.monthly, self.codes))
        self.state = self.table("state", lambda: series.latest_state(self.monthly))
        self.centroids = self.table("centroids", lambda: describe.district_centroids(self.clean))
        self.thresholds = self.table("thresholds", lambda: risk.risk_thresholds(self.features))
        self.targets = series.forecast_targets(self.monthly)
        trainable = series.trainable_categories(self.monthly, self.features)
        self.trainable = self.spark.createDataFrame(trainable.collect(), trainable.schema)
        self.ok = sorted(r["category"] for r in self.trainable.filter(F.col("error").isNull()).collect())
        self.split = series.chronological_split(self.features)

    # -- storage ---------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return self.store.version_path(self.version, "forecast", *parts)

    def table(self, name: str, build) -> DataFrame:
        path = self.path(name)
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            build().write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).schema
            return True
        except AnalysisException:
            return False

    # -- fitting -------------------------------------------------------------------
    def _ok(self) -> DataFrame:
        return bounded(self.spark.createDataFrame([(c,) for c in self.ok], "category string"))

    def _train(self) -> dict[str, dict[str, str]]:
        """Fit the member regressors for every trainable category and save them.

        Each is fitted on the training rows, for its scores, and on all rows, for forecasts.  Both happen in the same jobs.
        Returns the errors of every member by category.
        """
        split = self.split.join(self._ok(), "category", "left_semi")
        columns = [*KEYS, "n", "side", *regress.ZCOLS]
        parts = []
        for run, rows in ((SCORED, split), (REFITTED, split.withColumn("side", F.lit("train")))):
            scaling = self.table(f"scaling_{run}", lambda rows=rows: series.feature_scaling(rows, self.trainable))
            parts.append(regress.labelled(series.scaled_features(rows, scaling).select(columns), run))
        scaled = self.table("scaled", lambda: parts[0].unionByName(parts[1]))
        errors = {}
        for name, fitted in regress.fit_members(scaled.filter(F.col("side") == "train")).items():
            if isinstance(fitted, Exception):
                errors[name] = dict.fromkeys(self.ok, str(fitted))
                continue
            fitted = self.table(f"models/{name.replace(' ', '_')}", lambda fitted=fitted: fitted)
            found = {r["category"] for r in fitted.select("category").collect()}
            errors[name] = {c: NOT_FITTED for c in self.ok if not {f"{SCORED}:{c}", f"{REFITTED}:{c}"} <= found}
        return errors

    def _members(self, run: str) -> dict[str, DataFrame]:
        """The saved member models of one run."""
        paths = {name: self.path("models", name.replace(" ", "_")) for name in regress.MEMBERS}
        return {name: regress.of_run(self.spark.read.parquet(path), run) for name, path in paths.items() if self._exists(path)}

    def predict(self, rows: DataFrame, models: dict[str, DataFrame]) -> DataFrame | None:
        """``rows`` with the prediction of the model that each names in ``model``; each model scores its own rows only.

        Rows whose model was not fitted for their category are left out.
        """
        names = [*models, regress.ENSEMBLE] if len(models) == len(regress.MEMBERS) else list(models)
        return _union([regress.predict(rows.filter(F.col("model") == name).drop("model"), models, name) for name in names])

    def evaluation_table(self) -> DataFrame:
        """The test-row predictions of every model, computed once per version and saved."""
        self.leaderboard()
        return self.spark.read.parquet(self.path("evaluation"))

    def leaderboard(self) -> DataFrame:
        """The per-category model scores and flags, computed once per version and saved."""
        path = self.path("leaderboard")
        if self._exists(path):
            return self.spark.read.parquet(path)
        errors = self._train()
        names = F.explode(F.array(*map(F.lit, regress.MODEL_NAMES))).alias("model")
        test = regress.of_run(self.table("scaled", lambda: None), SCORED).filter(F.col("side") == "test").select("*", names)
        scored = self.predict(test, self._members(SCORED))
        if scored is None:
            scored = test.filter(F.lit(False)).withColumn("predicted", F.lit(0.0))
        scored = self.table("evaluation", lambda: scored.select(*KEYS, "n", "model", "predicted"))
        entries = []
        for category in self.ok:
            failed = {name: e[category] for name, e in errors.items() if category in e}
            for pos, name in enumerate(regress.MODEL_NAMES, start=1):
                error = "; ".join(failed.values()) or None if name == regress.ENSEMBLE else failed.get(name)
                entries.append((category, pos, name, ALL_FAILED if "Linear Regression" in failed else error))
        grid = self.spark.createDataFrame(entries, "category string, position int, model string, error string")
        grid = grid.join(risk.regression_metrics(scored), ["category", "model"], "left")
        good = grid.filter(F.col("error").isNull())
        chosen = risk.select_model(good, regress.ENSEMBLE, regress.MODEL_NAMES)
        board = grid.join(bounded(chosen), "category", "left").select(
            "category", "position", "model",
            *[F.coalesce(F.when(F.col("error").isNull(), F.col(c)), F.lit(0.0)).alias(c) for c in ("mae", "rmse", "r2")],
            F.coalesce(F.col("model") == F.col("best_model"), F.lit(False)) & F.col("error").isNull(),
            F.coalesce(F.col("model") == F.col("selected_model"), F.lit(False)) & F.col("error").isNull(),
            "error")
        board = board.toDF("category", "position", "model", "mae", "rmse", "r2", "is_best", "is_selected", "error")
        untrainable = self.trainable.filter(F.col("error").isNotNull()).select(
            "category", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("model"),
            *[F.lit(None).cast("double").alias(c) for c in ("mae", "rmse", "r2")],
            F.lit(None).cast("boolean").alias("is_best"), F.lit(None).cast("boolean").alias("is_selected"), "error")
        # Written last: a stored leaderboard says that the fitted models are stored too.
        board.unionByName(untrainable).coalesce(1).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def score(self, rows: DataFrame, model: str | None = None) -> DataFrame:
        """Predictions for feature ``rows`` by the refitted models (with the scaling of all rows).

        The model is the named one, else the one in the rows' column ``model``, else the selected one of each category.
        """
        if model is not None:
            rows = rows.withColumn("model", F.lit(model))
        elif "model" not in rows.columns:
            rows = rows.join(bounded(self.selection()), "category").withColumnRenamed("selected_model", "model")
        scaling = self.spark.read.parquet(self.path(f"scaling_{REFITTED}"))
        fitted = self.leaderboard().filter(F.col("error").isNull()).select("category", "model")
        scaled = series.scaled_features(rows, scaling).join(bounded(fitted), ["category", "model"], "left_semi")
        return self.predict(scaled, self._members(REFITTED)).drop(*regress.ZCOLS)

    def selection(self) -> DataFrame:
        board = self.leaderboard()
        return board.filter(F.col("is_selected")).select("category", F.col("model").alias("selected_model"))


def forecast_run(spark: SparkSession, folder: str) -> ForecastRun:
    version = IncidentStore(spark).ensure(folder)
    with _LOCK:
        key = spark.sparkContext.applicationId, version  # cached tables end with their session
        if key not in _RUNS:
            _RUNS[key] = ForecastRun(spark, folder)
        return _RUNS[key]


# -- series and feature jobs ------------------------------------------------------
def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Observed district-months per category with counts and mean coordinates."""
    return series.monthly_series(IncidentStore(spark).clean_table(folder))


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven forecasting features and the target count of every observed district-month."""
    return series.forecast_features(series.monthly_series(IncidentStore(spark).clean_table(folder)))


def district_codes(spark: SparkSession, folder: str) -> DataFrame:
    return series.district_codes(series.monthly_series(IncidentStore(spark).clean_table(folder)))


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return series.latest_state(series.monthly_series(IncidentStore(spark).clean_table(folder)))


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    features = forecast_features(spark, folder)
    return series.chronological_split(features).select("category", "district_name", "year", "month", "seq", "side")


def risk_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_thresholds(forecast_features(spark, folder))


def target_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows for every district at each category's default future period."""
    clean = IncidentStore(spark).clean_table(folder)
    monthly = series.monthly_series(clean)
    return series.target_features(series.latest_state(monthly), describe.district_centroids(clean),
                                  series.district_codes(monthly), series.forecast_targets(monthly))


def forecast_feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Training mean and population deviation of each feature per trainable category."""
    clean = IncidentStore(spark).clean_table(folder)
    monthly = series.monthly_series(clean)
    features = series.forecast_features(monthly)
    return series.feature_scaling(series.chronological_split(features),
                                  series.trainable_categories(monthly, features))


def _stand_in_scores(spark: SparkSession, folder: str) -> DataFrame:
    clean = IncidentStore(spark).clean_table(folder)
    monthly = series.monthly_series(clean)
    features = series.forecast_features(monthly)
    ok = series.trainable_categories(monthly, features).filter(F.col("error").isNull()).select("category")
    test = series.chronological_split(features).filter(F.col("side") == "test").join(bounded(ok), "category",
                                                                                         "left_semi")
    prev = test.select("category", "n", F.lit("Previous Month").alias("model"),
                       F.col("prev_month_crime").alias("predicted"))
    ma = test.select("category", "n", F.lit("Moving Average").alias("model"), F.col("ma3_crime").alias("predicted"))
    vote = test.select("category", "n", F.lit("Average Vote").alias("model"),
                       ((F.col("prev_month_crime") + F.col("ma3_crime")) / 2.0).alias("predicted"))
    return prev.unionByName(ma).unionByName(vote)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast error measures of the naive stand-in forecasts on the chronological test rows."""
    return risk.regression_metrics(_stand_in_scores(spark, folder))


def select_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Best and selected stand-in forecaster per category, preferring the average when close."""
    scores = risk.regression_metrics(_stand_in_scores(spark, folder))
    return risk.select_model(scores, "Average Vote", ["Previous Month", "Moving Average", "Average Vote"])


def risk_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Risk level and score of the moving-average stand-in forecast for every target row."""
    targets = target_features(spark, folder)
    features = forecast_features(spark, folder)
    thresholds = risk.risk_thresholds(features)
    preds = targets.join(bounded(thresholds.select("category")), "category", "left_semi") \
        .select("category", "district_name", F.greatest(F.col("ma3_crime"), F.lit(0.0)).alias("p"))
    graded = risk.grade(preds, thresholds, features)
    return graded.select("category", "district_name", round_half_even(F.col("p"), 2).alias("predicted"),
                         "risk_score", "risk_level", "color")


# -- model jobs ------------------------------------------------------------------------
def _test_predictions(spark: SparkSession, folder: str, model: str) -> DataFrame:
    scored = forecast_run(spark, folder).evaluation_table()
    return scored.filter(F.col("model") == model).select(*KEYS, "n", "predicted")


def linear_count_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares predictions of the chronological test rows."""
    return _test_predictions(spark, folder, "Linear Regression")


def svr_count_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """RBF support vector regression predictions of the chronological test rows."""
    return _test_predictions(spark, folder, "SVR")


def tree_count_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-ten regression tree predictions of the chronological test rows."""
    return _test_predictions(spark, folder, "Decision Tree Regressor")


def ensemble_count_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the three member predictions of the chronological test rows."""
    return _test_predictions(spark, folder, regress.ENSEMBLE)


def train_forecasters(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of the four forecasters per category, with best and selected flags."""
    return forecast_run(spark, folder).leaderboard().orderBy("category", "position")


def forecast_table(run: ForecastRun, targets: DataFrame, model: str | None = None) -> DataFrame:
    """Graded forecasts for feature rows ``targets`` with the selected (or named) model."""
    chosen = run.score(targets, model).withColumn("p", F.greatest(F.col("predicted"), F.lit(0.0)))
    graded = risk.grade(chosen, run.thresholds, run.features)
    districts = small(read_table(run.spark, run.folder, "districts"))
    out = graded.join(districts, "district_name", "left")
    return out.select(
        "category", "district_no", "district_name", F.col("month").cast("int"), F.col("year").cast("int"),
        month_name(F.col("month")).alias("month_name"), round_half_even(F.col("p"), 2).alias("predicted"),
        "risk_score", "risk_level", F.col("avg_lat").alias("latitude"), F.col("avg_lon").alias("longitude"),
        "model")


def all_targets(run: ForecastRun) -> DataFrame:
    return series.target_features(run.state, run.centroids, run.codes, run.targets)


def forecast_period(run: ForecastRun, category: str, year: int, month: int, model: str | None = None) -> DataFrame:
    """Graded forecasts of every district of a category for any month, by the selected or a named model."""
    run.leaderboard()
    period = [(category, year, month)] if category in run.ok else []
    targets = run.spark.createDataFrame(period, "category string, year int, month int")
    return forecast_table(run, series.target_features(run.state, run.centroids, run.codes, targets), model)


def forecast_at_period(spark: SparkSession, folder: str, month: int = 8, year: int = 2026, model: str | None = None) -> DataFrame:
    """Forecast and risk grade of every district of every trained category for one month, by the selected or a named model."""
    if not 1 <= month <= 12:
        raise ValueError("Month must be between 1 and 12.")
    run = forecast_run(spark, folder)
    board = run.leaderboard()
    if model is not None:
        fitted = [r["model"] for r in board.filter("model IS NOT NULL AND error IS NULL").select("model").distinct().orderBy("model").collect()]
        name = model.strip()
        matches = [m for m in fitted if m == name] or [m for m in fitted if m.lower() == name.lower()]
        if not name or HIDDEN_MODELS.search(name):
            model = None
        elif matches:
            model = matches[0]
        else:
            raise ValueError(f"Unknown or unavailable regression model: {name}. Available: {', '.join(fitted)}")
    periods = spark.createDataFrame([(c, year, month) for c in run.ok], "category string, year int, month int")
    return forecast_table(run, series.target_features(run.state, run.centroids, run.codes, periods), model).orderBy("category", "district_name")


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of each category's last twelve months, each from earlier incidents alone, beside what happened."""
    run = forecast_run(spark, folder)
    return run.table("backtest/forecasts", lambda: rolling_forecasts(
        run.monthly, lambda df, name: run.table(f"backtest/{name}", lambda: df))).orderBy("category", "district_name", "year", "month")


def forecast_all_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Next-period forecast and risk grade of every district of every trained category."""
    run = forecast_run(spark, folder)
    run.leaderboard()
    ok = bounded(spark.createDataFrame([(c,) for c in run.ok] or [("",)], "category string"))
    targets = all_targets(run).join(ok, "category", "left_semi")
    return forecast_table(run, targets).orderBy("category", "district_name")


def district_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Actual monthly counts beside the selected model's in-sample fitted counts."""
    return trend_table(forecast_run(spark, folder)).orderBy("category", "district_name", "year", "month")


def trend_table(run: ForecastRun, category: str | None = None, model: str | None = None) -> DataFrame:
    """Actual and fitted monthly counts of all categories or one, by the selected or a named model."""
    run.leaderboard()
    wanted = [(c,) for c in run.ok if category in (None, c)]
    ok = bounded(run.spark.createDataFrame(wanted, "category string"))
    return fitted_counts(run, run.features.join(ok, "category", "left_semi"), model).drop("model")


def fitted_counts(run: ForecastRun, rows: DataFrame, model: str | None = None) -> DataFrame:
    """Actual and fitted counts of feature ``rows``, by the named model, else as ``ForecastRun.score`` chooses it."""
    chosen = run.score(rows, model)
    return chosen.select("category", "district_name", F.col("year").cast("int"), F.col("month").cast("int"),
                         period_label(F.col("year"), F.col("month")).alias("label"),
                         month_name(F.col("month")).alias("month_name"), F.col("n").cast("double").alias("actual"),
                         round_half_even(F.col("predicted"), 2).alias("fitted"), "model")
