"""Cleaning raw incident reports and profiling their quality.

The cleaning chain runs in one pass over the distinct raw rows:

1. exact repeats collapse into one row with a ``copies`` count (a grouping on
   every raw column, so null equals null; copies of very frequent rows are
   removed inside each map task before the shuffle, however hot one group is);
2. the category is stripped of outer Unicode white space and upper-cased;
3. coordinates are read as finite decimals;
4. the incident time is parsed and placeholder times (00:00:00, 12:00:00)
   lose their hour;
5. rows with an out-of-range coordinate or a missing hour, category or
   district fail;
6. the district is looked up in the official dimension, by number for a
   numeric District column and by name (after community aliases) for a text
   one.

``flag_reports`` keeps every distinct row with its flags, so the clean table,
the cleaning report and the district rejects all derive from the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.numbers import LAT_RANGE, LON_RANGE, in_range, parse_decimal
from ..functions.text import is_blank, normalize_category
from ..functions.times import is_placeholder_time, parse_report_time
from ..sources.tables import ORDER_COLS
from .dimension import small

#: Bits for a row's place within its file; the others number the files.
ROW_BITS = 38

#: A row comes very often if it makes up more than one in this many rows, and has more than ``FREQUENT_ROWS`` copies.
FREQUENT_SHARE = 500
FREQUENT_ROWS = 10_000
TASK_ROWS = 100_000

REQUIRED_COLUMNS = ("Date", "Latitude", "Longitude", "Description", "District")

CLEAN_COLUMNS = (
    "ID", "Case_Number", "ts", "category", "district", "district_name", "latitude",
    "longitude", "hour", "month", "Block", "Location_Description", "Arrest", "Domestic",
    "Beat", "Ward", "Updated_On",
)

REPORT_COLUMNS = (
    "original_rows", "duplicate_rows", "null_date", "null_latitude", "null_longitude",
    "null_description", "null_district", "blank_descriptions", "invalid_dates",
    "invalid_latitude", "invalid_longitude", "invalid_coordinates", "placeholder_time_rows",
    "dropped_required_rows", "invalid_district_rows", "clean_rows", "removed_rows",
)

# Labels of the data-quality issues in the dashboard's fixed order, with the
# cleaning report counter each one shows.
QUALITY_ISSUES = [
    ("Duplicate rows", "duplicate_rows"),
    ("Blank descriptions", "blank_descriptions"),
    ("Invalid or missing dates", "invalid_dates"),
    ("Invalid latitude values", "invalid_latitude"),
    ("Invalid longitude values", "invalid_longitude"),
    ("Out-of-range coordinates", "invalid_coordinates"),
    ("Placeholder 00:00 / 12:00 time rows", "placeholder_time_rows"),
    ("Rows removed for required field problems", "dropped_required_rows"),
    ("Rows removed for invalid districts", "invalid_district_rows"),
]


def raw_columns(raw: DataFrame) -> list[str]:
    """The data columns of a raw table (its stored-order columns excluded)."""
    return [c for c in raw.columns if c not in ORDER_COLS]


def _frequent_marks(raw: DataFrame, n: int, mark: Column) -> list[int]:
    """The hashes of rows that come very often among ``n``: at most ``FREQUENT_SHARE`` of them."""
    if n <= FREQUENT_ROWS:
        return []
    least = max(FREQUENT_ROWS, n // FREQUENT_SHARE)
    counts = raw.groupBy(mark.alias("_mark")).agg(F.count(F.lit(1)).alias("n"))
    return [r["_mark"] for r in counts.filter(F.col("n") > least).collect()]


def collapse_repeats(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row with ``copies`` and the stored order of its first copy.

    Few rows repeat, so they are shuffled as they are and grouped afterwards; grouping whole rows before as well would
    fill the memory of large tasks and spill.  Only rows that come very often are reduced before the shuffle.
    A row's file and place in it are packed into one number, whose minimum needs no sort.
    """
    keys = raw_columns(raw)
    ordered = all(c in raw.columns for c in ORDER_COLS)
    mark, rows, firsts = F.xxhash64(*keys), raw, []
    if ordered:
        # One row per file, in file order.
        files = small(raw.select("src_file").distinct()
                      .select("src_file", F.row_number().over(Window.orderBy("src_file")).cast("long").alias("_file")))
        rows = raw.join(files, "src_file").withColumn("_first", F.shiftleft("_file", ROW_BITS) + F.col("src_row"))
        firsts = [F.min("_first").alias("_first")]
    merged = [F.sum("copies").alias("copies"), *firsts]
    rows = rows.select(mark.alias("_mark"), *keys, F.lit(1).cast("long").alias("copies"), *(["_first"] if ordered else []))
    n = raw.count()
    frequent = _frequent_marks(raw, n, mark)
    if frequent:
        often = F.col("_mark").isin(frequent)
        rows = rows.filter(~often).unionByName(rows.filter(often).groupBy("_mark", *keys).agg(*merged))
    # A task groups about ``TASK_ROWS`` rows, which fit into its memory however large the table is.
    parts = max(min(raw.sparkSession.sparkContext.defaultParallelism, n // 20_000 + 1), n // TASK_ROWS)
    grouped = rows.repartition(parts, "_mark").groupBy("_mark", *keys).agg(*merged)
    if not ordered:
        return grouped.select(*keys, "copies")
    grouped = grouped.withColumn("_file", F.shiftright("_first", ROW_BITS)).join(files, "_file")
    return grouped.select(*keys, "copies", "src_file", F.col("_first").bitwiseAND((1 << ROW_BITS) - 1).alias("src_row"))


def _as_text(col_name: str, df: DataFrame):
    col = F.col(col_name)
    return col if isinstance(df.schema[col_name].dataType, StringType) else col.cast("string")


def flag_rows(distinct: DataFrame) -> DataFrame:
    """Steps 2 to 5 on distinct rows: typed columns and the required-field flag."""
    ts = parse_report_time(_as_text("Date", distinct))
    flagged = distinct.select(
        "*",
        normalize_category(F.col("Description")).alias("category"),
        parse_decimal(_as_text("Latitude", distinct)).alias("c_lat"),
        parse_decimal(_as_text("Longitude", distinct)).alias("c_lon"),
        ts.alias("ts"),
    )
    placeholder = is_placeholder_time(F.col("ts"))
    flagged = flagged.select(
        "*",
        placeholder.alias("placeholder"),
        F.when(~placeholder, F.hour("ts")).alias("hour"),
        F.month("ts").alias("month"),
        (in_range(F.col("c_lat"), *LAT_RANGE) & in_range(F.col("c_lon"), *LON_RANGE)).alias("coords_ok"),
    )
    required_ok = (F.col("coords_ok") & F.col("hour").isNotNull() & F.col("category").isNotNull()
                   & F.col("District").isNotNull())
    return flagged.withColumn("required_ok", required_ok)


def name_numbered_districts(flagged: DataFrame, districts: DataFrame) -> DataFrame:
    """Step 6 for a numeric District: number to official name, unknown numbers to null."""
    dim = small(districts.select(F.col("district_no").alias("_dno"), F.col("district_name")))
    out = flagged.join(dim, flagged["District"] == dim["_dno"], "left")
    return out.withColumn("c_district", F.when(F.col("district_name").isNotNull(), F.col("District").cast("bigint"))).drop("_dno")


def name_text_districts(flagged: DataFrame, districts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Step 6 for a text District: whole-value, case-sensitive alias replacement, then exact names."""
    alias = small(aliases.select(F.col("alias_name").alias("_alias"), F.col("district_name").alias("_alias_to")))
    out = flagged.join(alias, flagged["District"] == alias["_alias"], "left")
    out = out.withColumn("_name", F.coalesce(F.col("_alias_to"), F.col("District")))
    dim = small(districts.select(F.col("district_no").alias("c_district"), F.col("district_name")))
    out = out.join(dim, out["_name"] == dim["district_name"], "left")
    return out.drop("_alias", "_alias_to", "_name")


def name_value_districts(flagged: DataFrame, districts: DataFrame) -> DataFrame:
    """Step 6 for District text holding numbers: matched to the district number by value."""
    dim = small(districts.select(F.col("district_no").alias("c_district"), F.col("district_name"),
                                 F.col("district_no").cast("double").alias("_dval")))
    value = parse_decimal(F.col("District").cast("string"))
    out = flagged.join(dim, value == dim["_dval"], "left")
    return out.drop("_dval")


def flag_reports(raw: DataFrame, districts: DataFrame, aliases: DataFrame | None = None,
                 district_kind: str | None = None) -> DataFrame:
    """Every distinct raw row with its cleaning flags and typed columns.

    ``district_kind`` is ``'number'`` (match district numbers), ``'name'``
    (match names after aliases) or ``'value'`` (numbers written as text,
    matched by value).  By default it follows the District column's type.
    """
    missing = sorted(set(REQUIRED_COLUMNS) - set(raw.columns))
    if missing:
        raise ValueError("Missing required columns: " + ", ".join(missing))
    if district_kind is None:
        district_kind = "name" if isinstance(raw.schema["District"].dataType, StringType) else "number"
    flagged = flag_rows(collapse_repeats(raw))
    if district_kind == "number":
        named = name_numbered_districts(flagged, districts)
    elif district_kind == "name":
        if aliases is None:
            raise ValueError("a text District column needs the alias table")
        named = name_text_districts(flagged, districts, aliases)
    elif district_kind == "value":
        named = name_value_districts(flagged, districts)
    else:
        raise ValueError(f"unknown district kind: {district_kind}")
    return named.withColumn("district_ok", F.col("district_name").isNotNull())


# Clean column name -> column of the flagged table that holds it.
_DERIVED = {"latitude": "c_lat", "longitude": "c_lon", "district": "c_district"}


def clean_from_flags(flagged: DataFrame, keep_order: bool = True) -> DataFrame:
    """The surviving rows in the clean schema (plus stored order when available)."""
    kept = flagged.filter(F.col("required_ok") & F.col("district_ok"))
    present = set(kept.columns)
    typed = []
    for c in CLEAN_COLUMNS:
        source = _DERIVED.get(c, c)
        if source not in present:
            continue
        col = F.col(source)
        if c == "Updated_On" and kept.schema[source].dataType.typeName() != "timestamp_ntz":
            col = col.cast("timestamp_ntz")
        elif c == "district":
            col = col.cast("bigint")
        typed.append(col.alias(c))
    if keep_order and all(c in present for c in ORDER_COLS):
        typed += [F.col(c) for c in ORDER_COLS]
    return kept.select(*typed)


def clean(raw: DataFrame, districts: DataFrame, aliases: DataFrame | None = None,
          district_kind: str | None = None) -> DataFrame:
    """Raw reports to clean incidents (lazy; emptiness is checked where the table is written)."""
    return clean_from_flags(flag_reports(raw, districts, aliases, district_kind))


def report_from_flags(flagged: DataFrame, *keys: str) -> DataFrame:
    """The cleaning report: raw-row profile, post-dedup validity and the funnel.

    One row, or one row for each value of ``keys``.
    """
    copies = F.col("copies")

    def raw_count(cond):
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("bigint")

    def distinct_count(cond):
        return F.count_if(cond).cast("bigint")

    agg = flagged.groupBy(*keys).agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("original_rows"),
        F.coalesce(F.sum(copies - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        raw_count(F.col("Date").isNull()).alias("null_date"),
        raw_count(F.col("Latitude").isNull()).alias("null_latitude"),
        raw_count(F.col("Longitude").isNull()).alias("null_longitude"),
        raw_count(F.col("Description").isNull()).alias("null_description"),
        raw_count(F.col("District").isNull()).alias("null_district"),
        raw_count(is_blank(F.col("Description"))).alias("blank_descriptions"),
        distinct_count(F.col("ts").isNull()).alias("invalid_dates"),
        distinct_count(F.col("c_lat").isNull()).alias("invalid_latitude"),
        distinct_count(F.col("c_lon").isNull()).alias("invalid_longitude"),
        distinct_count(~F.col("coords_ok")).alias("invalid_coordinates"),
        distinct_count(F.col("placeholder")).alias("placeholder_time_rows"),
        distinct_count(~F.col("required_ok")).alias("dropped_required_rows"),
        distinct_count(F.col("required_ok") & ~F.col("district_ok")).alias("invalid_district_rows"),
        distinct_count(F.col("required_ok") & F.col("district_ok")).alias("clean_rows"),
    )
    return agg.withColumn("removed_rows", F.col("original_rows") - F.col("clean_rows")).select(*keys, *REPORT_COLUMNS)


def cleaning_report(raw: DataFrame, districts: DataFrame, aliases: DataFrame | None = None,
                    district_kind: str | None = None) -> DataFrame:
    return report_from_flags(flag_reports(raw, districts, aliases, district_kind))


def quality_issues(report: DataFrame) -> DataFrame:
    """The nine labelled issues of a cleaning report, zeros included, with the shown total."""
    entries = ", ".join(f"{i + 1}, '{label}', {counter}" for i, (label, counter) in enumerate(QUALITY_ISSUES))
    long = report.selectExpr(f"stack({len(QUALITY_ISSUES)}, {entries}) as (position, issue, n)")
    long = long.select(F.col("position").cast("int"), "issue", F.col("n").cast("bigint"),
                       (F.col("n") > 0).alias("shown"))
    total = F.sum(F.when(F.col("shown"), F.col("n")).otherwise(F.lit(0))).over(Window.partitionBy(F.lit(1)))
    return long.withColumn("shown_total", total.cast("bigint")).orderBy("position")


def distinct_reports(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with their number of copies."""
    keys = raw_columns(raw)
    return collapse_repeats(raw.select(*keys))


def category_spellings(raw: DataFrame) -> DataFrame:
    """Each distinct non-null Description with its normalised category and raw row count."""
    counts = raw.filter(F.col("Description").isNotNull()).groupBy("Description").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("Description").alias("description"),
                         normalize_category(F.col("Description")).alias("category"), "n")


def coordinate_readings(raw: DataFrame) -> DataFrame:
    """Each distinct non-null raw latitude and longitude text, its value and range test."""
    long = raw.select(_as_text("Latitude", raw).alias("Latitude"), _as_text("Longitude", raw).alias("Longitude")) \
        .unpivot([], ["Latitude", "Longitude"], "column", "raw")
    counts = long.filter(F.col("raw").isNotNull()).groupBy("column", "raw").agg(F.count(F.lit(1)).alias("n"))
    value = parse_decimal(F.col("raw"))
    rng = F.when(F.col("column") == "Latitude", in_range(value, *LAT_RANGE)).otherwise(in_range(value, *LON_RANGE))
    return counts.select("column", "raw", value.alias("value"), rng.alias("in_range"), "n")


def time_readings(raw: DataFrame) -> DataFrame:
    """Each distinct non-null raw time text: parsed time, placeholder flag, hour and month."""
    counts = raw.filter(F.col("Date").isNotNull()).groupBy("Date").agg(F.count(F.lit(1)).alias("n"))
    ts = parse_report_time(F.col("Date"))
    out = counts.select(F.col("Date").alias("raw"), ts.alias("ts"), "n")
    placeholder = is_placeholder_time(F.col("ts"))
    return out.select("raw", "ts", placeholder.alias("placeholder"),
                      F.when(~placeholder, F.hour("ts")).alias("hour"), F.month("ts").alias("month"), "n")


def merge_versions(clean: DataFrame) -> DataFrame:
    """The current version of every report: of the rows that share an ``ID``, the one updated last.

    On equal times the later row in table order counts.  Adds ``versions`` (their number), ``first_updated`` and
    ``arrest_changed`` (whether an arrest was made in some but not in all versions that say so).
    """
    report = Window.partitionBy("ID")
    latest = report.orderBy(*[F.col(c).desc_nulls_last() for c in ("Updated_On", *ORDER_COLS)])
    rows = clean.select("*", F.row_number().over(latest).alias("_age"), F.count(F.lit(1)).over(report).alias("versions"),
                        F.min("Updated_On").over(report).alias("first_updated"),
                        F.coalesce(F.max("Arrest").over(report) != F.min("Arrest").over(report), F.lit(False)).alias("arrest_changed"))
    return rows.filter("_age = 1").drop("_age")


def without_district(flagged: DataFrame) -> DataFrame:
    """The distinct reports that cleaning drops only because they name no official district."""
    usable = F.col("coords_ok") & F.col("hour").isNotNull() & F.col("category").isNotNull()
    return flagged.filter(usable & ~F.col("district_ok")).select(
        "ID", "ts", "category", F.col("c_lat").alias("latitude"), F.col("c_lon").alias("longitude"), "hour", "month",
        F.col("District").alias("stored_district"))


def district_rejects(flagged: DataFrame, source: str) -> DataFrame:
    """Raw District values of rows that passed steps 1-5 but name no official district."""
    rejected = flagged.filter(F.col("required_ok") & ~F.col("district_ok"))
    return (rejected.groupBy(F.col("District").cast("string").alias("district_raw"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(source).alias("source"), "district_raw", "n"))
