"""Series, forecast features, risk grading and the stand-in classifier against reference SQL and hand examples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from incident_lens.operators import risk, series
from incident_lens.plans import (classify_jobs, classify_sql, forecast_jobs, forecast_sql
                                 )
from tests.conftest import assert_same_rows, duck

ORACLE_CASES = [
    (forecast_jobs.monthly_series, forecast_sql.MONTHLY_SERIES_SQL),
    (forecast_jobs.district_codes, forecast_sql.DISTRICT_CODES_SQL),
    (forecast_jobs.forecast_features, forecast_sql.FORECAST_FEATURES_SQL),
    (forecast_jobs.latest_state, forecast_sql.LATEST_STATE_SQL),
    (forecast_jobs.chronological_split, forecast_sql.CHRONOLOGICAL_SPLIT_SQL),
    (forecast_jobs.risk_thresholds, forecast_sql.RISK_THRESHOLDS_SQL),
    (classify_jobs.classification_frame, classify_sql.CLASSIFICATION_FRAME_SQL),
    (classify_jobs.balanced_class_weights, classify_sql.BALANCED_CLASS_WEIGHTS_SQL),
    (classify_jobs.confusion_matrix, classify_sql.CONFUSION_MATRIX_SQL),
    (classify_jobs.class_report, classify_sql.CLASS_REPORT_SQL),
    (classify_jobs.classification_metrics, classify_sql.CLASSIFICATION_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder, odd_folder, job, sql, which):
    path = folder if which == "sf0.01" else odd_folder
    assert_same_rows(job(spark, path), duck(path), sql)


def test_features_on_a_small_series(spark):
    monthly = spark.createDataFrame(
        [("X", "Austin", 2023, 3, 5, 41.9, -87.7), ("X", "Central", 2023, 1, 2, 41.8, -87.6),
         ("X", "Central", 2023, 2, 4, 41.8, -87.6), ("X", "Central", 2023, 5, 3, 41.8, -87.6),
         ("X", "Central", 2023, 6, 9, 41.8, -87.6)],
        "category string, district_name string, year int, month int, n long, avg_lat double, avg_lon double")
    feats = {(r.district_name, r.month): r for r in series.forecast_features(monthly).collect()}
    assert ("Austin", 3) not in feats
    jan, feb, may, jun = (feats[("Central", m)] for m in (1, 2, 5, 6))
    assert jan.prev_month_crime == 3.0 and jan.growth_rate == 0.0 and jan.ma3_crime == 2.0
    assert feb.prev_month_crime == 2.0 and feb.growth_rate == 1.0 and feb.ma3_crime == 3.0
    assert may.prev_month_crime == 4.0 and may.growth_rate == -0.25
    assert math.isclose(jun.ma3_crime, 16 / 3) and jun.growth_rate == 2.0 and jun.district_code == 1
    state = {r.district_name: r for r in series.latest_state(monthly).collect()}
    assert state["Central"].last_n == 9 and math.isclose(state["Central"].ma3_last, 16 / 3)
    assert state["Central"].growth_last == 2.0 and state["Austin"].growth_last == 0.0
    split = {r.month: r.side for r in series.chronological_split(series.forecast_features(monthly)).collect()}
    assert split == {1: "train", 2: "train", 5: "train", 6: "test"}
    th = risk.risk_thresholds(series.forecast_features(monthly)).first()
    assert math.isclose(th.p33, 2.99) and math.isclose(th.p66, 3.98)
    preds = spark.createDataFrame([("X", "a", -1.0), ("X", "b", 2.5), ("X", "c", 3.0), ("X", "d", 4.0),
                                   ("X", "e", 9.0)], "category string, district_name string, p double")
    graded = {r.district_name: (r.risk_level, r.risk_score) for r in
              risk.grade(preds.withColumn("p", F.greatest("p", F.lit(0.0))), risk.risk_thresholds(
                  series.forecast_features(monthly)), series.forecast_features(monthly)).collect()}
    assert graded == {"a": ("LOW", 0.0), "b": ("LOW", 25.0), "c": ("MEDIUM", 50.0), "d": ("HIGH", 75.0),
                      "e": ("HIGH", 100.0)}


def test_regression_metrics_and_selection(spark):
    scored = spark.createDataFrame([("X", "m", 1, 1.0), ("X", "m", 2, 2.0), ("X", "m", 3, 5.0)],
                                   "category string, model string, n long, predicted double")
    r = risk.regression_metrics(scored).first()
    assert (r.mae, r.rmse, r.r2) == (0.667, 1.155, -1.0)
    const = spark.createDataFrame([("X", "m", 2, 2.0), ("X", "m", 2, 2.0), ("Y", "m", 2, 2.0), ("Y", "m", 2, 3.0)],
                                  "category string, model string, n long, predicted double")
    assert {r.category: r.r2 for r in risk.regression_metrics(const).collect()} == {"X": 1.0, "Y": 0.0}

    def pick(ens_r2, ens_rmse):
        scores = spark.createDataFrame([("X", "Best", 0.9, 1.0, 1.0), ("X", "Vote", ens_r2, ens_rmse, 1.0)],
                                       "category string, model string, r2_raw double, rmse_raw double, "
                                       "mae_raw double")
        return risk.select_model(scores, "Vote", ["Best", "Vote"]).first().selected_model

    assert pick(0.897, 1.015) == "Vote"
    assert pick(0.897, 1.03) == "Best"
    assert pick(0.890, 1.01) == "Best"


def test_stratified_split_quotas(spark, folder):
    split = classify_jobs.stratified_split(spark, folder).collect()
    by_cat = {}
    for r in split:
        by_cat.setdefault(r.category, []).append(r)
    for cat, rows in by_cat.items():
        n = sum(r.n for r in rows)
        assert rows[0].test_total == math.ceil(0.3 * n - 1e-12)
        assert sum(r.n_test for r in rows) == rows[0].test_total
        if rows[0].stratified:
            for r in rows:
                assert abs(r.n_test - rows[0].test_total * r.n / n) < 1.0 + 1e-9
