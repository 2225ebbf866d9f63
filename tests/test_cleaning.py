"""Cleaning and description jobs against their reference SQL, plus edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incident_lens.operators import cleaning
from incident_lens.plans import cleaning_sql, describe_jobs
from tests.conftest import assert_same_rows, duck

ORACLE_CASES = [
    (describe_jobs.dataset_summary, cleaning_sql.DATASET_SUMMARY_SQL),
    (describe_jobs.category_list, cleaning_sql.CATEGORY_LIST_SQL),
    (describe_jobs.top_categories, cleaning_sql.TOP_CATEGORIES_SQL),
    (describe_jobs.category_share, cleaning_sql.CATEGORY_SHARE_SQL),
    (describe_jobs.hourly_counts, cleaning_sql.HOURLY_COUNTS_SQL),
    (describe_jobs.district_counts, cleaning_sql.DISTRICT_COUNTS_SQL),
    (describe_jobs.peak_hours, cleaning_sql.PEAK_HOURS_SQL),
    (describe_jobs.top_districts, cleaning_sql.TOP_DISTRICTS_SQL),
    (describe_jobs.top_districts_at_peak_hour, cleaning_sql.TOP_DISTRICTS_AT_PEAK_HOUR_SQL),
    (describe_jobs.highest_risk_districts, cleaning_sql.HIGHEST_RISK_DISTRICTS_SQL),
    (describe_jobs.district_centroids, cleaning_sql.DISTRICT_CENTROIDS_SQL),
    (describe_jobs.map_extent, cleaning_sql.MAP_EXTENT_SQL),
    (describe_jobs.density_grid, cleaning_sql.DENSITY_GRID_SQL),
    (describe_jobs.category_dashboard, cleaning_sql.CATEGORY_DASHBOARD_SQL),
    (describe_jobs.area_patterns, cleaning_sql.AREA_PATTERNS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder, odd_folder, job, sql, which):
    path = folder if which == "sf0.01" else odd_folder
    assert_same_rows(job(spark, path), duck(path), sql)


# Hand-made rows covering each cleaning rule; the values are invented for the test.
EDGE_ROWS = [
    (1, "2023-01-16 09:30:00", "41.885", "-87.625", " fraud ", 1),
    (1, "2023-01-16 09:30:00", "41.885", "-87.625", " fraud ", 1),
    (1, "2023-01-16 09:30:00", "41.885", "-87.625", "FRAUD", 1),
    (2, "2023-01-17 00:00:00", "41.88", "-87.63", "FRAUD", 1),
    (3, "2023-01-17 12:00:00", "41.88", "-87.63", "FRAUD", 1),
    (4, "2023-01-21 12:00:01", "90", "-180", "THREAT", 25),
    (5, "not a date", "41.88", "-87.63", "FRAUD", 1),
    (6, "2023-01-18 10:00:00", "abc", "-87.63", "FRAUD", 1),
    (7, "2023-01-18 10:00:00", "91.5", "-87.63", "FRAUD", 1),
    (8, "2023-01-18 10:00:00", "41.88", None, "FRAUD", 1),
    (9, "2023-01-18 10:00:00", "41.88", "-87.63", "   ", 1),
    (10, "2023-01-18 10:00:00", "41.88", "-87.63", "FRAUD", None),
    (11, "2023-01-18 10:00:00", "41.88", "-87.63", "FRAUD", 14),
    (12, "02/30/2023 01:00:00 PM", "41.88", "-87.63", "FRAUD", 1),
    (13, "02/28/2023 01:00:00 PM", "NaN", "-87.63", "FRAUD", 1),
    (14, "02/28/2023 12:30:00 AM", "0", "0", " café\t", 1),
]


def test_edge_rows(spark):
    raw = spark.createDataFrame(EDGE_ROWS, "ID long, Date string, Latitude string, Longitude string, "
                                           "Description string, District long")
    districts = spark.createDataFrame([(1, "Central"), (25, "Far North")], "district_no long, district_name string")
    report = cleaning.cleaning_report(raw, districts).first()
    assert report.original_rows == 16
    assert report.duplicate_rows == 1
    assert report.blank_descriptions == 1
    assert report.invalid_dates == 2
    assert report.invalid_latitude == 2
    assert report.invalid_longitude == 1
    assert report.invalid_coordinates == 4
    assert report.placeholder_time_rows == 2
    assert report.invalid_district_rows == 1
    assert report.clean_rows == 4
    clean = cleaning.clean(raw, districts).orderBy("ID", "category").collect()
    assert [r.ID for r in clean] == [1, 1, 4, 14]
    assert clean[3].category == "CAFÉ" and clean[3].hour == 0 and clean[3].latitude == 0.0
    assert {r.category for r in clean[:2]} == {"FRAUD"}


def test_text_districts_follow_aliases(spark):
    raw = spark.createDataFrame(
        [(1, "2023-01-16 09:30:00", "41.8", "-87.6", "X", d) for d in
         ["Central", "central", " Central", "11", "Old Town", "Nowhere"]],
        "ID long, Date string, Latitude string, Longitude string, Description string, District string")
    districts = spark.createDataFrame([(1, "Central"), (11, "Harbor")], "district_no long, district_name string")
    aliases = spark.createDataFrame([("Old Town", "Harbor")], "alias_name string, district_name string")
    rows = cleaning.clean(raw, districts, aliases).select("district", "district_name").collect()
    assert sorted((r.district, r.district_name) for r in rows) == [(1, "Central"), (11, "Harbor")]


def test_clean_table_is_partitioned_and_pruned(spark, folder):
    table = describe_jobs.clean_table(spark, folder)
    plan = table.filter(F.col("category") == "CARD SKIMMING").select("latitude")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "CARD SKIMMING" in plan


def test_select_incidents_slices(spark, folder):
    from incident_lens.operators import describe
    table = describe_jobs.clean_table(spark, folder)
    first = describe.preview_rows(table, 1).first().category
    default = describe.select_incidents(table)
    assert default.count() == table.filter(F.col("category") == first).count()
    at_ten = describe.select_incidents(table, "CARD SKIMMING", 10)
    assert at_ten.count() == table.filter((F.col("category") == "CARD SKIMMING") & (F.col("hour") == 10)).count()
