"""Descriptive jobs over the stored clean incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import describe
from .store import IncidentStore


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    return IncidentStore(spark).clean_table(folder, "crime_reports")


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return describe.dataset_summary(clean_table(spark, folder))


def category_list(spark: SparkSession, folder: str) -> DataFrame:
    return describe.category_list(clean_table(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return describe.preview_rows(clean_table(spark, folder), 20)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return describe.top_categories(clean_table(spark, folder), 20)


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    return describe.category_share(describe.top_categories(clean_table(spark, folder), 20), 7)


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return describe.hourly_counts(clean_table(spark, folder))


def district_counts(spark: SparkSession, folder: str) -> DataFrame:
    return describe.district_counts(clean_table(spark, folder))


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return describe.peak_hours(clean_table(spark, folder)).orderBy("category")


def top_districts(spark: SparkSession, folder: str) -> DataFrame:
    return describe.top_districts(clean_table(spark, folder), 5)


def top_districts_at_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    return describe.top_districts_at_peak_hour(clean_table(spark, folder), 5)


def highest_risk_districts(spark: SparkSession, folder: str) -> DataFrame:
    return describe.highest_risk_districts(clean_table(spark, folder))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    return describe.map_points(clean_table(spark, folder), 5000)


def district_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return describe.district_centroids(clean_table(spark, folder))


def map_extent(spark: SparkSession, folder: str) -> DataFrame:
    return describe.map_extent(clean_table(spark, folder))


def density_grid(spark: SparkSession, folder: str) -> DataFrame:
    return describe.density_grid(clean_table(spark, folder))


def category_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return describe.category_dashboard(clean_table(spark, folder))


def area_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """How incidents of each category spread over districts, beats and wards, and what marks them there."""
    return describe.area_patterns(IncidentStore(spark).clean_table(folder))
