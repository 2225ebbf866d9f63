"""District classifier jobs: frame, split, weights, the five models and their scores.

The split is assigned once per clean-table version and written as a table
partitioned by category, so every model fit reads only its category's
partition and a lost executor recomputes nothing upstream.  Fitted models
are kept for the life of the session, keyed by that version.
"""

from __future__ import annotations

import threading
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.ml.classification import DecisionTreeClassificationModel, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.features import point_weight
from ..operators import classify, cleaning, describe, evaluation
from ..operators.dimension import bounded, small
from ..session import allow_group_limit
from ..sources.tables import ORDER_COLS, read_table
from .forecast_jobs import forecast_all_districts
from .store import IncidentStore

_RUNS: dict[tuple[str, str], "ClassifierRun"] = {}
_RUNS_LOCK = threading.Lock()

#: Models that Spark can save; others are fitted once a session.
SAVED_MODELS = {"Logistic Regression": LogisticRegressionModel, "Decision Tree": DecisionTreeClassificationModel}

METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1"]


def _materialize_small(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Re-create a small, bounded result (per category or per district) without its lineage."""
    return spark.createDataFrame(df.collect(), df.schema)


class ClassifierRun:
    """The shared split and fitted classifiers of one clean-table version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        store = IncidentStore(spark)
        self.store = store
        self.version = store.ensure(folder)
        self.clean = store.clean_table(folder)
        self.split_path = store.version_path(self.version, "classifier_split")
        try:
            spark.read.parquet(self.split_path).schema
        except AnalysisException:
            frame = classify.classification_frame(self.clean)
            (classify.assign_split(frame).hint("rebalance", "category").write.mode("overwrite")
             .partitionBy("category").parquet(self.split_path))
        stored = spark.read.parquet(self.split_path).schema
        # Partition values are text: a category such as 0110 must not turn into a number.
        self.split = spark.read.schema(StructType(
            [StructField("category", StringType()) if f.name == "category" else f for f in stored])).parquet(self.split_path)
        self.train = self.split.filter(~F.col("is_test"))
        self.test = self.split.filter(F.col("is_test"))
        self.stats = _materialize_small(spark, classify.standardizer(self.train))
        self.weights = _materialize_small(spark, classify.balanced_weights(self.train))
        self.labels = _materialize_small(
            spark, self.split.select("category", "district_name", "label").distinct())
        self.k = {r["category"]: r["k"] for r in
                  self.labels.groupBy("category").agg(F.count(F.lit(1)).alias("k")).collect()}
        self.categories = sorted(self.k)
        self.models: dict[tuple[str, str], tuple[object, str | None]] = {}
        self.score_tables: dict[str, DataFrame] = {}
        self.lock = threading.Lock()

    # -- inputs ----------------------------------------------------------------
    def scaled(self, rows: DataFrame) -> DataFrame:
        return classify.standardize(rows, self.stats)

    def train_rows(self, *categories: str) -> DataFrame:
        rows = self.train.filter(F.col("category").isin(*categories))
        weights = bounded(self.weights.select("category", "label", "weight"))
        return self.scaled(rows).join(weights, ["category", "label"])

    def test_rows(self, category: str | None = None) -> DataFrame:
        rows = self.test if category is None else self.test.filter(F.col("category") == category)
        return self.scaled(rows)

    # -- models ----------------------------------------------------------------
    def _fit(self, name: str, category: str):
        k = self.k[category]
        train = self.train_rows(category)
        if name == "Logistic Regression":
            return classify.fit_logistic(train, k)
        if name == "Decision Tree":
            return classify.fit_tree(train, k)
        raise ValueError(name)

    def _fit_kernel_svms(self, categories: list[str]) -> dict[str, tuple[object, str | None]]:
        try:
            return classify.fit_kernel_svms(self.train_rows(*categories), {c: self.k[c] for c in categories})
        except Exception as exc:  # what fails for all is the error of each
            return dict.fromkeys(categories, (None, str(exc) or type(exc).__name__))

    def _saved_or_fitted(self, name: str, category: str):
        """The model saved with this version of the table, or a new one, which is saved if Spark can."""
        kind = SAVED_MODELS.get(name)
        if kind is None:
            return self._fit(name, category)
        path = self.store.version_path(self.version, "classifiers", name.replace(" ", "_"), sha256(category.encode()).hexdigest()[:24])
        # A model's data is written last.
        if not self.store.exists(f"{path}/data"):
            self._fit(name, category).write().overwrite().save(path)
        return kind.load(path)

    def models_for(self, name: str) -> dict[str, tuple[object, str | None]]:
        """``name`` models of every category; those not yet loaded or fitted are so at the same time."""
        with self.lock:
            missing = [c for c in self.categories if (name, c) not in self.models]
        if missing:
            if name == "SVM":
                fitted = self._fit_kernel_svms(missing)
            else:
                fitted = classify.fit_per_category(missing, lambda c: self._saved_or_fitted(name, c))
            with self.lock:
                self.models |= {(name, c): result for c, result in fitted.items() if result[0] is not None}
        else:
            fitted = {}
        # A failure is reported but not kept, so that the next call tries again.
        return {c: self.models.get((name, c)) or fitted[c] for c in self.categories}

    # -- predictions -------------------------------------------------------------
    def _named(self, scored: DataFrame, label_col: str) -> DataFrame:
        names = bounded(self.labels.select("category", F.col("label").alias("_pl"),
                                           F.col("district_name").alias("predicted")))
        out = scored.withColumn("_pl", F.col(label_col).cast("int"))
        return out.join(names, ["category", "_pl"], "left").drop("_pl")

    def naive_bayes_predictions(self, rows: DataFrame) -> DataFrame:
        model = classify.fit_naive_bayes(self.scaled(self.train))
        return self._named(classify.predict_naive_bayes(self.scaled(rows), model), "prediction")

    def _per_category(self, name: str, rows_for, transform) -> tuple[DataFrame | None, dict[str, str]]:
        parts, errors = [], {}
        for c, (model, err) in self.models_for(name).items():
            if model is None:
                errors[c] = err
                continue
            parts.append(transform(model, rows_for(c)))
        if not parts:
            return None, errors
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out, errors

    def model_predictions(self, name: str, rows_for=None) -> tuple[DataFrame | None, dict[str, str]]:
        """Test-row predictions (``predicted`` district) of one model for every category."""
        rows_for = rows_for or self.test_rows
        if name == "Naive Bayes":
            return self.naive_bayes_predictions(self.test), {}
        if name == "Voting Ensemble (LR+SVM+DT)":
            return self.vote_predictions(rows_for)

        def transform(model, rows):
            scored = model.transform(rows)
            return scored.select(*rows.columns, F.col("prediction"))

        scored, errors = self._per_category(name, rows_for, transform)
        return (self._named(scored, "prediction") if scored is not None else None), errors

    def vote_predictions(self, rows_for=None) -> tuple[DataFrame | None, dict[str, str]]:
        rows_for = rows_for or self.test_rows
        members = {m: self.models_for(m) for m in ("Logistic Regression", "SVM", "Decision Tree")}
        parts, errors = [], {}
        for c in self.categories:
            fitted = {m: members[m][c] for m in members}
            failed = [f"{m}: {e}" for m, (model, e) in fitted.items() if model is None]
            if failed:
                errors[c] = "; ".join(failed)
                continue
            rows = rows_for(c)
            keep = rows.columns
            scored = rows
            for alias, m in (("p_lr", "Logistic Regression"), ("p_svm", "SVM"), ("p_dt", "Decision Tree")):
                model = fitted[m][0]
                out = model.transform(scored)
                scored = out.select(*keep, *[x for x in ("p_lr", "p_svm") if x in out.columns],
                                    vector_to_array(F.col("probability")).alias(alias))
            parts.append(classify.soft_vote(scored, ["p_lr", "p_svm", "p_dt"]).select(*keep, "vote"))
        if not parts:
            return None, errors
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return self._named(out, "vote"), errors

    # -- scores ------------------------------------------------------------------
    def scores(self, name: str) -> DataFrame:
        """Per category: test rows and metrics of one model, with its error text (zeros on failure).

        Computed once per model and kept as a small table (one row per category).
        """
        with self.lock:
            cached = self.score_tables.get(name)
        if cached is None:
            cached = _materialize_small(self.spark, self._scores(name))
            if cached.filter(F.col("error").isNotNull()).isEmpty():
                with self.lock:
                    self.score_tables[name] = cached
        return cached

    def _scores(self, name: str) -> DataFrame:
        scored, errors = self.model_predictions(name)
        plan = self.labels
        if scored is not None:
            # The metrics read the counts several times; the rows are scored once.
            counts = _materialize_small(self.spark, evaluation.confusion_counts(scored))
            metrics = evaluation.classification_metrics(counts, plan)
        else:
            metrics = None
        test_rows = self.test.groupBy("category").agg(F.count(F.lit(1)).alias("test_rows"))
        base = test_rows.select("category", "test_rows")
        if metrics is not None:
            base = base.join(metrics.drop("rows"), "category", "left")
        else:
            for c in METRIC_COLUMNS:
                base = base.withColumn(c, F.lit(None).cast("double"))
        err_df = self.spark.createDataFrame(list(errors.items()) or [("", None)], "category string, error string")
        out = base.join(bounded(err_df), "category", "left")
        return out.select("category", "test_rows", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in METRIC_COLUMNS],
                          "error")

    def report_tables(self, name: str) -> dict[str, DataFrame]:
        scored, _ = self.model_predictions(name)
        if scored is None:  # no category has a fitted model: every count is zero
            scored = self.test.filter(F.lit(False)).withColumn("predicted", F.lit(None).cast("string"))
        counts = _materialize_small(self.spark, evaluation.confusion_counts(scored))
        return {"class_report": evaluation.class_report(counts, self.labels),
                "confusion_matrix": evaluation.full_confusion(counts, self.labels)}


def classifier_run(spark: SparkSession, folder: str) -> ClassifierRun:
    store = IncidentStore(spark)
    version = store.ensure(folder)
    key = spark.sparkContext.applicationId, version  # fitted models end with their session
    with _RUNS_LOCK:
        if key not in _RUNS:
            _RUNS[key] = ClassifierRun(spark, folder)
        return _RUNS[key]


# -- jobs ------------------------------------------------------------------------
def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return IncidentStore(spark).clean_table(folder)


def classification_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Features and label of every clean incident in a category with two or more districts."""
    return classify.classification_frame(_clean(spark, folder)).select(*classify.FRAME_COLUMNS)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and test rows per category and district of the seeded 70/30 split."""
    run = classifier_run(spark, folder)
    plan = classify.split_plan(run.split.select(*classify.FRAME_COLUMNS))
    return classify.split_summary(run.split, plan)


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights over all rows of each category's frame."""
    frame = classify.classification_frame(_clean(spark, folder))
    return classify.balanced_weights(frame).select("category", "district_name", "n", "weight")


def _model_scores(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return classifier_run(spark, folder).scores(name).drop("error")
    job.__name__ = name.lower().replace(" ", "_")
    job.__doc__ = f"Test-side accuracy, precision, recall and F1 of the {name} classifier per category."
    return job


naive_bayes_classifier = _model_scores("Naive Bayes")
logistic_classifier = _model_scores("Logistic Regression")
kernel_svm_classifier = _model_scores("SVM")
decision_tree_classifier = _model_scores("Decision Tree")
soft_vote_classifier = _model_scores("Voting Ensemble (LR+SVM+DT)")


def leaderboard(run: ClassifierRun) -> DataFrame:
    parts = []
    for pos, name in enumerate(classify.MODEL_NAMES, start=1):
        parts.append(run.scores(name).select("category", F.lit(pos).alias("position"), F.lit(name).alias("model"),
                                             *METRIC_COLUMNS, "error"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_classifiers(spark: SparkSession, folder: str, model: str = classify.DEFAULT_MODEL) -> DataFrame:
    """The five-model leaderboard per category; writes the chosen model's report tables."""
    run = classifier_run(spark, folder)
    board = leaderboard(run)
    out_root = run.store.version_path(run.version, "classifier_reports", model.replace(" ", "_"))
    board_path = run.store.version_path(run.version, "classifier_leaderboard")
    board.write.mode("overwrite").parquet(board_path)
    tables = run.report_tables(model)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_root}/{name}")
    prediction_points_table(run, model).write.mode("overwrite").parquet(f"{out_root}/prediction_points")
    return spark.read.parquet(board_path).orderBy("category", "position")


def prediction_points_table(run: ClassifierRun, model: str = classify.DEFAULT_MODEL, k: int = 1500) -> DataFrame:
    allow_group_limit(run.spark, k)
    w = Window.partitionBy("category").orderBy(*ORDER_COLS)
    first = run.split.withColumn("seq", F.row_number().over(w)).filter(F.col("seq") <= k)
    locations = run.clean.select("category", *ORDER_COLS, "latitude", "longitude")
    first = first.join(locations, ["category", *ORDER_COLS])

    def rows_for(c):
        return run.scaled(first.filter(F.col("category") == c))

    if model == "Naive Bayes":
        scored = run.naive_bayes_predictions(first)
    else:
        scored, _ = run.model_predictions(model, rows_for)
        if scored is None:
            scored = first.filter(F.lit(False)).withColumn("predicted", F.lit(None).cast("string"))
    return scored.select("category", F.col("seq").cast("int"), "latitude", "longitude", "hour", "district_name",
                         "predicted", (F.col("predicted") == F.col("district_name")).alias("is_correct"))


def classifier_prediction_points(spark: SparkSession, folder: str) -> DataFrame:
    """The default model's predictions for each category's first 1,500 incidents in table order."""
    return prediction_points_table(classifier_run(spark, folder)).orderBy("category", "seq")


def assign_missing_districts(spark: SparkSession, folder: str) -> DataFrame:
    """The district that the default model predicts for each report dropped only for its missing or unknown district."""
    run = classifier_run(spark, folder)
    lost = cleaning.without_district(run.store.flagged(folder))
    keep = ["category", "ID", "ts", "latitude", "longitude", "stored_district"]
    rows = lost.select(*keep, *classify.incident_features())
    scored, errors = run.model_predictions(classify.DEFAULT_MODEL, lambda c: run.scaled(rows.filter(F.col("category") == c)))
    if errors:
        raise RuntimeError(f"No district model for {', '.join(sorted(errors))}: {next(iter(errors.values()))}")
    numbers = small(read_table(spark, folder, "districts").withColumnRenamed("district_name", "predicted"))
    return scored.join(numbers, "predicted").select("ID", "ts", "category", "latitude", "longitude", "stored_district",
                                                    "district_no", F.col("predicted").alias("district_name"))


def risk_heat_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted map cells that show where the default district model errs and where the forecast risk is high."""
    run = classifier_run(spark, folder)
    places = run.clean.select("category", *ORDER_COLS, "latitude", "longitude")

    def rows_for(category: str) -> DataFrame:
        mine = F.col("category") == category
        return run.scaled(run.split.filter(mine).join(places.filter(mine), ["category", *ORDER_COLS]))

    scored, _ = run.model_predictions(classify.DEFAULT_MODEL, rows_for)
    errors = scored.select("category", "latitude", "longitude", point_weight(is_correct=F.col("predicted") == F.col("district_name")).alias("weight"))
    risks = forecast_all_districts(spark, folder).select("category", "latitude", "longitude", point_weight(risk_level=F.col("risk_level")).alias("weight"))
    return describe.weighted_cells(errors.withColumn("layer", F.lit("predictions")).unionByName(risks.withColumn("layer", F.lit("forecast"))))


def _stand_in(spark: SparkSession, folder: str):
    frame = classify.classification_frame(_clean(spark, folder), keep_order=False)
    counts = classify.cell_majority_confusion(frame)
    labels = frame.select("category", "district_name").distinct()
    return counts, labels


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the cell-majority stand-in classifier per category, over all rows."""
    counts, labels = _stand_in(spark, folder)
    return evaluation.classification_metrics(counts, labels)


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-district precision, recall, F1 and support of the stand-in classifier."""
    counts, labels = _stand_in(spark, folder)
    return evaluation.class_report(counts, labels)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in confusion counts for every (actual, predicted) district pair, zeros included."""
    counts, labels = _stand_in(spark, folder)
    return evaluation.full_confusion(counts, labels)


def _requested(col, default):
    return F.when(col.isNull() | (col == ""), default).otherwise(col)


def train_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged training request with the chosen model's leaderboard scores."""
    requests = read_table(spark, folder, "dashboard_requests").filter(F.col("route") == "/api/train")
    clean = _clean(spark, folder)
    first_category = clean.orderBy(*ORDER_COLS).limit(1).select("category").scalar()
    run = classifier_run(spark, folder)
    board = bounded(leaderboard(run).select("category", F.col("model").alias("_model"), *METRIC_COLUMNS))
    trainable = bounded(run.labels.select(F.col("category").alias("_cat")).distinct())
    req = requests
    crime = _requested(F.col("crime"), first_category)
    model = _requested(F.col("model"), F.lit(classify.DEFAULT_MODEL))
    hidden = F.lower(model).rlike("random forest|gradient boost|mlp")
    model = F.when(hidden, F.lit("Naive Bayes")).otherwise(model)
    req = req.select("request_id", crime.alias("crime"), model.alias("model"))
    req = req.join(trainable, req["crime"] == trainable["_cat"], "left")
    known = F.col("model").isin(*classify.MODEL_NAMES)
    error = (F.when(F.col("_cat").isNull(), F.lit(classify.TOO_FEW_DISTRICTS))
             .when(~known, F.lit("Unknown model selected.")))
    req = req.withColumn("error", error)
    joined = req.join(board, (req["crime"] == board["category"]) & (req["model"] == board["_model"])
                      & req["error"].isNull(), "left")
    return joined.select("request_id", "crime", "model", "error", *METRIC_COLUMNS).orderBy("request_id")
