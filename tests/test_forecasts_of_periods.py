"""Rolling forecasts use earlier months only, and forecasts of any period follow the caller."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from incident_lens.plans import forecast_jobs


def test_forecasts_of_any_period(spark, small_folder):
    usual = {(r["category"], r["district_name"]): r for r in forecast_jobs.forecast_all_districts(spark, small_folder).collect()}
    one = next(iter(usual.values()))
    same = forecast_jobs.forecast_at_period(spark, small_folder, one["month"], one["year"]).filter(F.col("category") == one["category"]).collect()
    assert {r["district_name"]: r for r in same} == {d: r for (c, d), r in usual.items() if c == one["category"]} != {}
    past = forecast_jobs.forecast_at_period(spark, small_folder, 2, 2001, " svr ").collect()
    assert {(r["model"], r["year"], r["month_name"]) for r in past} == {("SVR", 2001, "February")} and len(past) == len(usual)
    with pytest.raises(ValueError, match="Month must be between 1 and 12."):
        forecast_jobs.forecast_at_period(spark, small_folder, 13)
    with pytest.raises(ValueError, match="Unknown or unavailable regression model: Oracle. Available: Decision Tree Regressor, "):
        forecast_jobs.forecast_at_period(spark, small_folder, model="Oracle")
