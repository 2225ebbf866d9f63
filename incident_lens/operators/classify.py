"""District classifiers: features, the seeded split, class weights and the models.

Within one category, each incident's district is predicted from six
features: the 0.01-degree cell (``lat_bin``, ``lon_bin``), ``hour``,
``month``, ``weekday`` (Monday 0) and ``is_weekend``.  Labels are the
zero-based alphabetical rank of the district within the category.

Everything up to the model fits is relational and handles all categories in
one job.  Gaussian naive Bayes is closed-form, so it is fitted by one
aggregation and scored with array expressions; logistic regression and the
decision tree are MLlib fits, one per category, and the kernel SVMs are fitted
by passes over the rows of all categories.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Generator, Iterator
from decimal import Decimal
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import is_weekend, spatial_bin, weekday_monday0
from ..sources.tables import ORDER_COLS
from .dimension import bounded
from .sampling import seeded_hash, select_by_quota

FEATURES = ("lat_bin", "lon_bin", "hour", "month", "weekday", "is_weekend")
FRAME_COLUMNS = ("category", "ID", *FEATURES, "district_name", "label")

TOO_FEW_DISTRICTS = "Need at least two districts for model training."

MODEL_NAMES = ["Naive Bayes", "Logistic Regression", "SVM", "Decision Tree", "Voting Ensemble (LR+SVM+DT)"]
DEFAULT_MODEL = "Logistic Regression"

TEST_SHARE = 0.3
SPLIT_SEED = 42


# -- frame -------------------------------------------------------------------
def district_labels(clean: DataFrame) -> DataFrame:
    """Per category with at least two districts: each district's zero-based alphabetical label."""
    names = clean.select("category", "district_name").distinct()
    w = Window.partitionBy("category")
    ranked = names.select("category", "district_name",
                          (F.dense_rank().over(w.orderBy("district_name")) - 1).cast("int").alias("label"),
                          F.count(F.lit(1)).over(w).alias("_k"))
    return ranked.filter(F.col("_k") >= 2).drop("_k")


def incident_features() -> list[Column]:
    """The six features of clean incidents."""
    weekday = weekday_monday0(F.col("ts"))
    return [spatial_bin(F.col("latitude")).alias("lat_bin"), spatial_bin(F.col("longitude")).alias("lon_bin"),
            F.col("hour"), F.col("month"), weekday.cast("int").alias("weekday"), is_weekend(weekday).cast("int").alias("is_weekend")]


def classification_frame(clean: DataFrame, keep_order: bool = True) -> DataFrame:
    """Features and label for every clean incident of a category with two or more districts."""
    labels = bounded(district_labels(clean))
    order = list(ORDER_COLS) if keep_order and all(c in clean.columns for c in ORDER_COLS) else []
    rows = clean.select("category", "ID", *incident_features(), "district_name", *order)
    joined = rows.join(labels, ["category", "district_name"])
    return joined.select(*FRAME_COLUMNS, *order)


# -- split -------------------------------------------------------------------
def split_plan(frame: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Per category and district: rows, test rows, the category's test total and the mode.

    Stratified when every district has two rows or more and both sides hold
    at least one row per district; quotas are ``floor(test_total * n / N)``
    plus one for the largest remainders (ties by label).
    """
    counts = frame.groupBy("category", "label", "district_name").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("category")
    base = counts.select(
        "*", F.sum("n").over(w).alias("n_rows"), F.count(F.lit(1)).over(w).alias("n_classes"),
        F.min("n").over(w).alias("_min"))
    share = F.lit(Decimal(str(test_share)))
    base = base.withColumn("test_total", F.ceil(F.col("n_rows").cast("decimal(20,0)") * share).cast("bigint"))
    base = base.withColumn("stratified", (F.col("_min") >= 2) & (F.col("test_total") >= F.col("n_classes"))
                           & (F.col("n_rows") - F.col("test_total") >= F.col("n_classes")))
    prod = F.col("test_total") * F.col("n")
    base = base.withColumn("_floor", F.floor(prod / F.col("n_rows")).cast("bigint")) \
        .withColumn("_rem", prod - F.col("_floor") * F.col("n_rows"))
    base = base.withColumn("_left", F.col("test_total") - F.sum("_floor").over(w))
    base = base.withColumn("_rank", F.row_number().over(w.orderBy(F.col("_rem").desc(), F.col("label").asc())))
    quota = F.col("_floor") + F.when(F.col("_rank") <= F.col("_left"), 1).otherwise(0)
    return base.select("category", "label", "district_name", "n", quota.cast("bigint").alias("n_test"),
                       "test_total", "stratified", "n_rows", "n_classes")


def assign_split(frame: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``is_test``: the seeded test side, stratified per district where the plan allows."""
    plan = split_plan(frame, test_share)
    hashed = frame.withColumn("_h", seeded_hash(seed, *ORDER_COLS))
    modes = bounded(plan.select("category", "stratified").distinct())
    hashed = hashed.join(modes, "category")
    strat = select_by_quota(hashed.filter(F.col("stratified")), ["category", "label"],
                            plan.select("category", "label", "n_test"), "n_test", "_h", out_col="is_test")
    plain = select_by_quota(hashed.filter(~F.col("stratified")), ["category"],
                            plan.select("category", "test_total").distinct(), "test_total", "_h", out_col="is_test")
    return strat.unionByName(plain).drop("_h", "stratified")


def split_summary(assigned: DataFrame, frame_plan: DataFrame) -> DataFrame:
    """Rows and test rows per category and district as assigned, with the plan's totals and mode."""
    got = assigned.groupBy("category", "district_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("n_test"))
    plan = frame_plan.select("category", "test_total", "stratified").distinct()
    return got.join(bounded(plan), "category").select("category", "district_name", "n", "n_test",
                                                      "test_total", "stratified")


def balanced_weights(rows: DataFrame) -> DataFrame:
    """Balanced class weight ``N / (K * n)`` per category and district over ``rows``."""
    counts = rows.groupBy("category", "district_name", "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("category")
    return counts.select("category", "district_name", "label", "n",
                         (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).alias("weight"))


# -- stand-in: the majority district of each map cell -------------------------
def cell_majority_confusion(frame: DataFrame) -> DataFrame:
    """Confusion counts of predicting each row's cell's most frequent district (ties by name).

    Computed from (category, cell, district) counts alone: every row of a
    cell gets the same prediction, so rows never need to be re-joined.
    """
    cells = frame.groupBy("category", "lat_bin", "lon_bin", "district_name").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("category", "lat_bin", "lon_bin").orderBy(F.col("n").desc(), F.col("district_name").asc())
    best = cells.select("category", "lat_bin", "lon_bin", F.first("district_name").over(w).alias("predicted"),
                        "district_name", "n")
    return (best.groupBy("category", F.col("district_name").alias("actual"), "predicted")
            .agg(F.sum("n").cast("bigint").alias("n")))


# -- standardisation -----------------------------------------------------------
def standardizer(train: DataFrame, cols=FEATURES) -> DataFrame:
    """Per category: training mean and population deviation (1 when 0) of each feature."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias("m_" + c), F.stddev_pop(F.col(c).cast("double")).alias("s_" + c)]
    stats = train.groupBy("category").agg(*aggs)
    return stats.select("category", *[F.col("m_" + c) for c in cols],
                        *[F.when(F.col("s_" + c) == 0, 1.0).otherwise(F.col("s_" + c)).alias("s_" + c) for c in cols])


def standardize(rows: DataFrame, stats: DataFrame, cols=FEATURES, out: str = "features") -> DataFrame:
    """Add ``z_<col>`` columns and an assembled vector column ``out``."""
    joined = rows.join(bounded(stats), "category")
    z = [((F.col(c).cast("double") - F.col("m_" + c)) / F.col("s_" + c)).alias("z_" + c) for c in cols]
    scaled = joined.select(*rows.columns, *z)
    return VectorAssembler(inputCols=["z_" + c for c in cols], outputCol=out).transform(scaled)


# -- Gaussian naive Bayes, relational ------------------------------------------
def fit_naive_bayes(train: DataFrame, cols=FEATURES, smoothing: float = 1e-9) -> DataFrame:
    """Per category: each class's log density at its mean times its prior, means and variances as arrays indexed by label.

    Variances get ``smoothing`` times the largest feature variance of the
    category's training rows added, as Gaussian naive Bayes does.
    """
    zcols = ["z_" + c for c in cols]
    per_class = train.groupBy("category", "label").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias("mu_" + c) for c in zcols], *[F.var_pop(c).alias("var_" + c) for c in zcols])
    overall = train.groupBy("category").agg(
        F.greatest(*[F.var_pop(c) for c in zcols]).alias("_maxvar"), F.count(F.lit(1)).alias("_N"))
    joined = per_class.join(overall, "category")
    eps = F.lit(smoothing) * F.col("_maxvar")
    # What depends on the class alone is worked out here and not for every row.
    peak = F.log(F.col("n") / F.col("_N")) - sum(0.5 * F.log(F.lit(2.0 * math.pi) * (F.col("var_" + c) + eps)) for c in zcols)
    params = joined.select(
        "category", "label", peak.alias("log_peak"),
        F.array(*[F.col("mu_" + c) for c in zcols]).alias("mu"),
        F.array(*[F.col("var_" + c) + eps for c in zcols]).alias("var"))
    return params.groupBy("category").agg(
        F.array_sort(F.collect_list(F.struct("label", "log_peak", "mu", "var"))).alias("classes"))


def predict_naive_bayes(rows: DataFrame, model: DataFrame, cols=FEATURES) -> DataFrame:
    """Add ``prediction`` (label with the highest joint log likelihood, lowest label on ties)."""
    x = F.array(*[F.col("z_" + c) for c in cols])
    joined = rows.join(bounded(model), "category")
    loglik = F.transform(
        F.col("classes"),
        lambda k: F.struct(
            (k["log_peak"] + F.aggregate(
                F.zip_with(F.zip_with(k["mu"], k["var"], lambda m, v: F.struct(m.alias("m"), v.alias("v"))),
                           x, lambda mv, xi: -(xi - mv["m"]) * (xi - mv["m"]) / (2.0 * mv["v"])),
                F.lit(0.0), lambda acc, t: acc + t)).alias("ll"),
            (-k["label"]).alias("neg_label")))
    best = F.array_max(loglik)
    return joined.withColumn("prediction", (-best["neg_label"]).cast("double")).drop("classes")


# -- MLlib models ----------------------------------------------------------------
def _labelled(df: DataFrame, k: int) -> DataFrame:
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(k), "name": "label"}}
    return df.withColumn("label", F.col("label").cast("double").alias("label", metadata=meta))


def fit_logistic(train: DataFrame, k: int, max_iter: int = 1000):
    """Balanced multinomial logistic regression; L2 with C = 1 on the summed loss.

    MLlib minimises the weighted mean loss plus ``regParam / 2 * |w|^2``;
    dividing the summed objective by the total weight (N for balanced
    weights) gives ``regParam = 1 / N``.
    """
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", family="multinomial",
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                            maxIter=max_iter, tol=1e-6)
    return lr.fit(_labelled(train, k))


def fit_tree(train: DataFrame, k: int, depth: int = 10, seed: int = 42):
    """Balanced Gini decision tree of depth ``depth``; thresholds come from binned values."""
    dt = DecisionTreeClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxDepth=depth,
                                maxBins=64, impurity="gini", seed=seed)
    return dt.fit(_labelled(train, k))


def random_fourier_weights(d_in: int, d_out: int, gamma: float, seed: int = 42):
    """Frequencies and phases approximating the RBF kernel exp(-gamma |x - y|^2)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d_out, d_in))
    b = rng.uniform(0.0, 2.0 * math.pi, size=d_out)
    return w, b


def fourier_features(z: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """sqrt(2/D) cos(W z + b) of every row of ``z``, and the constant feature after them, in the precision of ``z``."""
    out = np.empty((len(z), len(b) + 1), z.dtype)
    np.cos(z @ w.T.astype(z.dtype) + b.astype(z.dtype), out=out[:, :-1])
    out[:, :-1] *= math.sqrt(2.0 / len(b))
    out[:, -1] = SVM_BIAS
    return out


class KernelSVM:
    """RBF support vector classifier approximated with random Fourier features.

    The one-vs-rest hinge-loss problems of a category are solved together.  A
    row's Fourier features serve all classes and are computed anew in every
    pass, so that what Spark keeps of a row is its standardised values alone,
    packed in blocks.  They need single precision only; sums are double.
    A multinomial logistic model over the K margins gives calibrated class
    probabilities.
    """

    def __init__(self, w, b, coef, k, calibrator=None):
        self.w, self.b, self.coef, self.k, self.calibrator = w, b, coef, k, calibrator

    def margins(self, df: DataFrame) -> DataFrame:
        """Add vector ``margins``: every class's decision value."""
        w, b, coef = self.w, self.b, self.coef

        @F.pandas_udf("array<double>")
        def decide(z: pd.DataFrame) -> pd.Series:
            return pd.Series(list(decision_values(z.to_numpy(np.float32), w, b, coef)))

        return df.withColumn("margins", array_to_vector(decide(F.struct(*["z_" + c for c in FEATURES]))))

    def transform(self, df: DataFrame) -> DataFrame:
        with_m = self.margins(df).withColumnRenamed("features", "_features")
        scored = self.calibrator.transform(with_m.withColumnRenamed("margins", "features"))
        return scored.withColumnRenamed("features", "margins").withColumnRenamed("_features", "features")


# Value of the constant feature that stands in for each class's intercept.
SVM_BIAS = 3.0


#: Rows whose Fourier features are computed at once: they stay in the processor's cache.
SVM_ROWS = 2048

#: One training row within a packed block.
PACKED_ROW = np.dtype([("z", "f4", len(FEATURES)), ("label", "i4"), ("weight", "f4")])


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Standardised features, label and weight as blocks of ``PACKED_ROW`` values, each of one category."""
    for batch in batches:
        categories = batch.column(0).dictionary_encode()
        of, columns = categories.indices.to_numpy(), [column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]]
        rows = np.empty(len(of), PACKED_ROW)
        rows["z"], rows["label"], rows["weight"] = np.column_stack(columns[:-2]), columns[-2], columns[-1]
        blocks = [rows[of == i].tobytes() for i in range(len(categories.dictionary))]
        yield pa.RecordBatch.from_arrays([categories.dictionary, pa.array(blocks, pa.binary())], names=["category", "block"])


def packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Category and rows of packed blocks, at most ``SVM_ROWS`` at a time."""
    for batch in batches:
        for category, block in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows = np.frombuffer(block.as_buffer(), PACKED_ROW)
            for start in range(0, len(rows), SVM_ROWS):
                yield category, rows[start:start + SVM_ROWS]


def add_packed(blocks: DataFrame, measure) -> dict[str, np.ndarray]:
    """Per category: the sum of ``measure(category, rows)``, an array of numbers, over all packed rows."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for category, rows in packed_rows(batches):
            found = measure(category, rows)
            sums[category] = sums[category] + found if category in sums else found
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         names=["category", "sums"])

    total = {}
    for category, sums in blocks.mapInArrow(add_up, "category string, sums binary").collect():
        total[category] = total.get(category, 0.0) + np.frombuffer(sums)
    return total


def decision_values(z: np.ndarray, w: np.ndarray, b: np.ndarray, coef: np.ndarray) -> np.ndarray:
    """Every class's decision value for the rows of ``z``."""
    out, coef = np.empty((len(z), len(coef))), coef.T.astype(z.dtype)
    for start in range(0, len(z), SVM_ROWS):
        out[start:start + SVM_ROWS] = fourier_features(z[start:start + SVM_ROWS], w, b) @ coef
    return out


def hinge_loss(x: np.ndarray, labels: np.ndarray, weights: np.ndarray, coef: np.ndarray) -> tuple[float, np.ndarray]:
    """The weighted one-vs-rest hinge losses of all classes, summed, and their gradient."""
    own = np.arange(len(x)), labels
    short = x @ coef.T
    short[own] *= -1
    short += 1
    np.maximum(short, 0, out=short)
    pull = (short > 0) * weights[:, None]
    pull[own] *= -1
    return float(short.sum(axis=1, dtype=float) @ weights.astype(float)), pull.T @ x


def descend(start: np.ndarray, max_iter: int, tol: float, memory: int = 10) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """L-BFGS with step halving: yields points, is sent the function's value and gradient there, and returns the lowest point."""
    at, steps = start, deque(maxlen=memory)
    now, slope = yield at
    for _ in range(max_iter):
        way, used = -slope, []
        for s, y in reversed(steps):
            used.append((s @ way) / (s @ y))
            way = way - used[-1] * y
        if steps:
            s, y = steps[-1]
            way = way * ((s @ y) / (y @ y))
        for (s, y), share in zip(steps, reversed(used)):
            way = way + (share - (y @ way) / (s @ y)) * s
        size = 1.0 if steps else 1.0 / max(1e-12, float(np.linalg.norm(slope)))
        for _ in range(20):
            new = at + size * way
            then, next_slope = yield new
            if then <= now + 1e-4 * size * (slope @ way):
                break
            size /= 2
        else:
            break
        if (new - at) @ (next_slope - slope) > 1e-14:
            steps.append((new - at, next_slope - slope))
        gain, at, now, slope = now - then, new, then, next_slope
        if gain <= tol * abs(now):
            break
    return at


def minimize_all(values, starts: dict, max_iter: int, tol: float = 1e-6) -> dict:
    """The lowest point of several functions; ``values`` gives value and gradient of all that are still sought, at one point each."""
    searches, found = {key: descend(start, max_iter, tol) for key, start in starts.items()}, {}
    points = {key: next(search) for key, search in searches.items()}
    while points:
        for key, result in values(dict(points)).items():
            try:
                points[key] = searches[key].send(result)
            except StopIteration as end:
                found[key] = end.value
                del points[key]
    return found


def minimize(value, start: np.ndarray, max_iter: int, tol: float = 1e-6) -> np.ndarray:
    """The lowest point of one function; ``value`` gives its value and gradient."""
    return minimize_all(lambda at: {0: value(at[0])}, {0: start}, max_iter, tol)[0]


def fit_kernel_svms(train: DataFrame, classes: dict[str, int], dims: int = 128, c: float = 1.0, max_iter: int = 50,
                    seed: int = 42) -> dict[str, tuple[KernelSVM | None, str | None]]:
    """Fit the approximate RBF SVM of every category in ``classes``, which gives their numbers of labels.

    gamma = 1 / (d * variance of all standardised training values).  Every pass over the rows serves all categories.
    Returns each category's model, or the error text of its calibration.
    """
    n = train.count()
    # A category can lie in one file: every core gets rows, and no task very many.
    parts = max(min(train.sparkSession.sparkContext.defaultParallelism, n // 20_000 + 1), n // 500_000)
    rows = train.select("category", *["z_" + col for col in FEATURES], F.col("label").cast("int"), "weight")
    rows = rows.mapInArrow(pack_rows, "category string, block binary").repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)

    def moments(_: str, part: np.ndarray) -> np.ndarray:
        z = part["z"].astype(float)
        return np.array([len(z), part["weight"].sum(dtype=float), z.sum(), (z * z).sum()])

    try:
        kernels, scales, sizes = {}, {}, {}
        for category, (size, weight, total, squares) in add_packed(rows, moments).items():
            values = size * len(FEATURES)
            var = squares / values - (total / values) ** 2
            kernels[category] = random_fourier_weights(len(FEATURES), dims, 1.0 / (len(FEATURES) * var) if var > 0 else 1.0, seed)
            scales[category], sizes[category] = classes[category] * (weight or 1.0), int(size)

        def objectives(points: dict[str, np.ndarray]) -> dict[str, tuple[float, np.ndarray]]:
            coefs = {category: flat.reshape(-1, dims + 1).astype(np.float32) for category, flat in points.items()}

            def measure(category: str, part: np.ndarray) -> np.ndarray:
                if category not in coefs:
                    return np.zeros(1)
                loss, slope = hinge_loss(fourier_features(part["z"], *kernels[category]), part["label"], part["weight"], coefs[category])
                return np.append(slope.ravel().astype(float), loss)

            sums = add_packed(rows, measure)
            return {category: (sums[category][-1] / scales[category] + flat @ flat / (2 * c * scales[category]),
                               (sums[category][:-1] + flat / c) / scales[category]) for category, flat in points.items()}

        found = minimize_all(objectives, {category: np.zeros(classes[category] * (dims + 1)) for category in kernels}, max_iter)

        def calibrated(category: str) -> KernelSVM:
            k, (w, b) = classes[category], kernels[category]
            coef = found[category].reshape(k, dims + 1)

            def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for _, part in packed_rows(batches):
                    values = pa.array(decision_values(part["z"], w, b, coef).ravel())
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * k), values)
                    yield pa.RecordBatch.from_arrays([pa.array(part["label"]), lists], names=["label", "margins"])

            margins = rows.filter(F.col("category") == category).coalesce(max(1, min(parts, sizes[category] // 50_000)))
            margins = margins.mapInArrow(decide, "label int, margins array<double>").select("label", array_to_vector("margins").alias("features"))
            return KernelSVM(w, b, coef, k, LogisticRegression(
                featuresCol="features", labelCol="label", family="multinomial", regParam=1e-4, standardization=True,
                maxIter=100).fit(_labelled(margins, k)))

        return fit_per_category(list(classes), calibrated)
    finally:
        rows.unpersist()


def fit_kernel_svm(train: DataFrame, k: int, **options) -> KernelSVM:
    """Fit the approximate RBF SVM of one category with ``k`` labels."""
    model, error = fit_kernel_svms(train.withColumn("category", F.lit("")), {"": k}, **options)[""]
    if model is None:
        raise RuntimeError(error)
    return model


def soft_vote(scored: DataFrame, prob_cols: list[str]) -> DataFrame:
    """Mean of the members' probability arrays; the highest mean wins, the lowest label on ties."""
    arrays = [F.col(c) for c in prob_cols]
    mean = F.zip_with(F.zip_with(arrays[0], arrays[1], lambda a, b: a + b), arrays[2],
                      lambda ab, c: (ab + c) / F.lit(3.0))
    return scored.withColumn("vote_prob", mean).withColumn(
        "vote", (F.array_position(F.col("vote_prob"), F.array_max(F.col("vote_prob"))) - 1).cast("double"))


def fit_per_category(categories: list[str], fit, max_workers: int = 8) -> dict:
    """Run ``fit(category)`` for each category, several at once (Spark runs their jobs concurrently)."""
    out = {}
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(categories) or 1))) as pool:
        futures = {c: pool.submit(fit, c) for c in categories}
        for c, fut in futures.items():
            try:
                out[c] = (fut.result(), None)
            except Exception as exc:
                out[c] = (None, str(exc) or type(exc).__name__)
    return out
