"""Merged report versions, districts for reports without one, and weighted heat layers."""

from __future__ import annotations

from pyspark.sql import functions as F

from incident_lens.operators import cleaning, describe
from incident_lens.plans import classify_jobs
from incident_lens.sources.tables import read_table


def test_reports_without_a_district_get_one(spark, small_folder):
    got = classify_jobs.assign_missing_districts(spark, small_folder)
    districts = {r["district_no"]: r["district_name"] for r in read_table(spark, small_folder, "districts").collect()}
    rows = got.collect()
    assert rows and all(r["stored_district"] not in districts and districts[r["district_no"]] == r["district_name"] for r in rows)
    run = classify_jobs.classifier_run(spark, small_folder)
    lost = cleaning.without_district(run.store.flagged(small_folder)).filter(F.col("category").isin(run.categories))
    assert len(rows) == lost.count()
    # A model loaded from storage answers like the one that was saved.
    run.models.clear()
    assert sorted(map(str, classify_jobs.assign_missing_districts(spark, small_folder).collect())) == sorted(map(str, rows))


def test_weighted_cells(spark):
    points = [("A", "predictions", 41.804, -87.6, 1.0), ("A", "predictions", 41.796, -87.6, 0.42), ("A", "predictions", 0.0, -87.6, 1.0), ("A", "forecast", 41.8, -87.6, 0.72)]
    cells = describe.weighted_cells(spark.createDataFrame(points, "category string, layer string, latitude double, longitude double, weight double"))
    assert {(r["layer"], r["lat_bin"], r["points"], round(r["weight"], 9)) for r in cells.collect()} == {("predictions", 41.8, 2, 1.42), ("forecast", 41.8, 1, 0.72)}


def test_heat_layers_weigh_errors_and_risks(spark, small_folder):
    cells = classify_jobs.risk_heat_layers(spark, small_folder).collect()
    assert {r["layer"] for r in cells} == {"predictions", "forecast"}
    assert all(0.42 * r["points"] - 1e-9 <= r["weight"] <= r["points"] + 1e-9 for r in cells)
