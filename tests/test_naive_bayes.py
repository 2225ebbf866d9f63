"""The naive Bayes classifier's stored class terms against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from incident_lens.operators import classify


def test_class_terms_are_worked_out_once(spark):
    points = [(0, 0.0, 1.0), (0, 2.0, 3.0), (0, 4.0, 5.0), (1, 10.0, 1.0), (1, 12.0, 3.0)]
    rows = spark.createDataFrame([("A", *p) for p in points], "category string, label int, z_hour double, z_month double")
    model = classify.fit_naive_bayes(rows, cols=("hour", "month"), smoothing=0.0)
    peaks = [k["log_peak"] for k in model.first()["classes"]]
    assert peaks == pytest.approx([math.log(n / 5) - sum(0.5 * math.log(2 * math.pi * v) for v in variances)
                                   for n, variances in ((3, (8 / 3, 8 / 3)), (2, (1.0, 1.0)))])
    assert classify.predict_naive_bayes(rows, model, cols=("hour", "month")).filter("prediction = label").count() == 5
