"""Stored results follow the input: replaced tables, new files, text that looks like numbers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from incident_lens.functions.numbers import parse_decimal
from incident_lens.functions.times import parse_report_time
from incident_lens.operators import cleaning, describe
from incident_lens.plans import classify_jobs, describe_jobs, stream_jobs
from incident_lens.sources.tables import read_reports, read_table


@pytest.fixture()
def small_copy(spark, small_folder, tmp_path) -> str:
    """A folder of its own with a part of the reports; two categories get names made of digits for the test."""
    reports = read_table(spark, small_folder, "crime_reports").filter("ID % 3 = 0")
    reports.withColumn("Description", F.when(F.col("ID") % 2 == 0, "0110").otherwise("0486")).write.parquet(f"{tmp_path}/crime_reports.parquet")
    read_table(spark, small_folder, "districts").write.parquet(f"{tmp_path}/districts.parquet")
    return str(tmp_path)


def test_a_replaced_table_is_read_at_once(spark, small_folder, small_copy):
    before = describe_jobs.dataset_summary(spark, small_copy).first()["rows"]
    read_table(spark, small_folder, "crime_reports").write.mode("overwrite").parquet(f"{small_copy}/crime_reports.parquet")
    assert describe_jobs.dataset_summary(spark, small_copy).first()["rows"] > before


def test_categories_of_digits_stay_text(spark, small_copy):
    assert {r[0] for r in classify_jobs.stratified_split(spark, small_copy).select("category").distinct().collect()} == {"0110", "0486"}


def test_a_stream_reads_only_new_files(spark, small_folder, small_copy):
    path = f"{small_copy}/crime_reports.parquet"
    first = stream_jobs.stream_clean_ingest(spark, small_copy).count()
    assert stream_jobs.stream_clean_ingest(spark, small_copy).count() == first
    read_table(spark, small_folder, "crime_reports").filter("ID % 3 = 1").write.mode("append").parquet(path)
    assert stream_jobs.stream_clean_ingest(spark, small_copy).count() > first


def test_repeats_collapse_without_a_sort(spark, small_folder):
    plan = cleaning.collapse_repeats(read_reports(spark, small_folder))._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_only_frequent_rows_are_grouped_before_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "FREQUENT_ROWS", 20)
    monkeypatch.setattr(cleaning, "TASK_ROWS", 20)
    rows = [(i % 30, None if i % 2 else "a") for i in range(60)] + [(7, None)] * 50 + [(None, None)] * 3
    table = spark.createDataFrame(rows, "n int, t string")
    assert {(r["n"], r["t"]): r["copies"] for r in cleaning.collapse_repeats(table).collect()} == Counter(rows)
    rare = cleaning.collapse_repeats(table.filter("n != 7"))._jdf.queryExecution().executedPlan().toString()
    before = rare[rare.index("Exchange hashpartitioning(_mark"):]
    assert "HashAggregate" not in before[:before.find("== Initial")]


def test_a_line_feed_at_the_end_is_no_number_or_time(spark):
    rows = spark.createDataFrame([("41.5\n", "2024-01-02\n"), ("41.5", "2024-01-02")], "n string, t string")
    got = rows.select(parse_decimal(F.col("n")), parse_report_time(F.col("t")).isNull()).collect()
    assert [tuple(r) for r in got] == [(None, True), (41.5, False)]


def test_map_points_cut_a_large_category_before_the_shuffle(spark):
    rows = [("A", float(i), 0.0, "X", i % 24, f"f{i % 3}", i) for i in range(300)]
    clean = spark.createDataFrame(rows, "category string, latitude double, longitude double, district_name string, hour int, "
                                        "src_file string, src_row long")
    points = describe.map_points(clean, k=5000)
    assert "WindowGroupLimit" in points._jdf.queryExecution().toString()
    got = [r["latitude"] for r in describe.map_points(clean, k=20).filter("layer = 'all'").orderBy("seq").collect()]
    assert got == [float(3 * i) for i in range(20)]
