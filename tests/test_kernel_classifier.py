"""The kernel classifier's loss and solver against small problems worked out by hand."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from incident_lens.operators import classify
from incident_lens.plans.classify_jobs import ClassifierRun


def test_hinge_loss_and_its_gradient():
    draw = np.random.default_rng(1)
    x, labels, weights, coef = draw.normal(size=(40, 5)), draw.integers(0, 3, 40), draw.uniform(1, 2, 40), draw.normal(size=(3, 5))
    loss, slope = classify.hinge_loss(x, labels, weights, coef)
    by_hand = sum(w * max(0.0, 1 - (1 if c == label else -1) * (row @ coef[c])) for row, label, w in zip(x, labels, weights) for c in range(3))
    assert loss == pytest.approx(by_hand)
    step = np.zeros_like(coef)
    step[1, 2] = 1e-7
    assert (classify.hinge_loss(x, labels, weights, coef + step)[0] - loss) / 1e-7 == pytest.approx(slope[1, 2], rel=1e-4)


def test_minimize_finds_the_lowest_point():
    scale, goal = np.array([1.0, 30.0, 0.2]), np.array([3.0, -1.0, 5.0])
    found = classify.minimize(lambda x: (float(scale @ (x - goal) ** 2), 2 * scale * (x - goal)), np.zeros(3), 100, 1e-14)
    assert found == pytest.approx(goal, abs=1e-4)


def test_kernel_classifier_separates_a_ring(spark):
    draw = np.random.default_rng(2)
    points = draw.normal(size=(1500, 2))
    rows = [(*map(float, p), 0.0, 0.0, 0.0, 0.0, int(p @ p > 1.4), 1.0) for p in points]
    table = spark.createDataFrame(rows, ", ".join(f"z_{c} double" for c in classify.FEATURES) + ", label int, weight double")
    scored = classify.fit_kernel_svm(table, 2).transform(table.withColumn("features", F.lit(0)))
    assert scored.filter("prediction = label").count() > 1350


def test_categories_are_fitted_in_the_same_passes(spark, monkeypatch):
    draw = np.random.default_rng(3)
    columns = ", ".join(f"z_{c} double" for c in classify.FEATURES)
    rows = [(name, *map(float, p), 0.0, 0.0, 0.0, 0.0, int(p[axis] > 0), 1.0)
            for axis, name in enumerate(("A", "B")) for p in draw.normal(size=(400, 2))]
    table = spark.createDataFrame(rows, f"category string, {columns}, label int, weight double").withColumn("features", F.lit(0))
    passes, add_packed = [], classify.add_packed
    monkeypatch.setattr(classify, "add_packed", lambda *args: passes.append(1) or add_packed(*args))
    together = classify.fit_kernel_svms(table, {"A": 2, "B": 2})
    shared, alone = len(passes), []
    for name in ("A", "B"):
        model, error = together[name]
        mine = table.filter(F.col("category") == name)
        assert error is None and model.transform(mine).filter("prediction = label").count() > 360
        passes.clear()
        assert classify.fit_kernel_svm(mine, 2).coef == pytest.approx(model.coef, abs=1e-2)
        alone.append(len(passes))
    assert shared < sum(alone)


def test_rows_are_scored_once(spark, monkeypatch):
    rows = [("A", "North" if i % 2 else "South", i % 2) for i in range(40)]
    table, scored = spark.createDataFrame(rows, "category string, district_name string, label int"), spark.sparkContext.accumulator(0)

    @F.pandas_udf("string")
    def predict(names: pd.Series) -> pd.Series:
        scored.add(len(names))
        return names

    run = object.__new__(ClassifierRun)
    run.spark, run.test, run.labels = spark, table, table.distinct()
    monkeypatch.setattr(run, "model_predictions", lambda name: (table.withColumn("predicted", predict("district_name")), {}))
    assert [(r["test_rows"], r["accuracy"]) for r in run._scores("Naive Bayes").collect()] == [(40, 100.0)]
    assert scored.value == 40
