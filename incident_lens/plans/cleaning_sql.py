"""Reference SQL (DuckDB dialect) for the cleaning and description jobs.

Each constant states, over views named after the stored tables, what the
job of the same name returns.  The tests run them in DuckDB and compare
the results with the Spark jobs.  ``CLEAN_CTE`` is the shared cleaning
chain; the constants below embed it.
"""

# Leading and trailing Unicode white space in RE2 syntax (the White_Space
# property: tab to carriage return, U+0085 and the separator categories).
_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_DECIMAL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _decimal(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_DECIMAL}') AND isfinite(TRY_CAST({col} AS DOUBLE)) "
            f"THEN TRY_CAST({col} AS DOUBLE) END")


def _time(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({col}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
            f"THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') END")


def _category(col: str) -> str:
    return f"nullif(upper(regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g')), '')"


def flagged_cte(source: str = "crime_reports", named: bool = False) -> str:
    """CTEs ``distinct_rows``, ``typed``, ``flagged`` for one raw table."""
    if named:
        district_join = (
            "LEFT JOIN district_aliases a ON t.District = a.alias_name "
            "LEFT JOIN districts d ON coalesce(a.district_name, t.District) = d.district_name")
    else:
        district_join = "LEFT JOIN districts d ON t.District = d.district_no"
    return f"""
distinct_rows AS (
  SELECT ID, Case_Number, Date, Block, Description, Location_Description, Arrest, Domestic,
         Beat, District, Ward, Latitude, Longitude, Updated_On, count(*) AS copies
  FROM {source} GROUP BY ALL),
parsed AS (
  SELECT *, {_category('Description')} AS category, {_decimal('Latitude')} AS lat,
         {_decimal('Longitude')} AS lon, {_time('Date')} AS ts
  FROM distinct_rows),
typed AS (
  SELECT *, coalesce(hour(ts) IN (0, 12) AND minute(ts) = 0 AND second(ts) = 0, false) AS placeholder,
         coalesce(lat BETWEEN -90 AND 90, false) AND coalesce(lon BETWEEN -180 AND 180, false) AS coords_ok
  FROM parsed),
flagged AS (
  SELECT t.*, CAST(CASE WHEN NOT placeholder THEN hour(ts) END AS INTEGER) AS hour,
         CAST(month(ts) AS INTEGER) AS month,
         coords_ok AND NOT placeholder AND ts IS NOT NULL AND category IS NOT NULL
           AND t.District IS NOT NULL AS required_ok,
         d.district_no AS d_no, d.district_name, d.district_name IS NOT NULL AS district_ok
  FROM typed t {district_join})"""


CLEAN_CTE = f"""WITH {flagged_cte()},
clean AS (
  SELECT ID, Case_Number, ts, category, d_no AS district, district_name, lat AS latitude, lon AS longitude,
         hour, month, Block, Location_Description, Arrest, Domestic, Beat, Ward, Updated_On
  FROM flagged WHERE required_ok AND district_ok)"""

CLEAN_INCIDENTS_SQL = CLEAN_CTE + "\nSELECT * FROM clean"

CLEAN_NAMED_INCIDENTS_SQL = f"""WITH {flagged_cte('crime_reports_named', named=True)}
SELECT ID, Case_Number, ts, category, d_no AS district, district_name, lat AS latitude, lon AS longitude,
       hour, month, Block, Location_Description, Arrest, Domestic, Beat, Ward, Updated_On
FROM flagged WHERE required_ok AND district_ok"""

_REPORT_SELECT = """
SELECT CAST(sum(copies) AS BIGINT) AS original_rows,
       CAST(sum(copies - 1) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE Date IS NULL), 0) AS BIGINT) AS null_date,
       CAST(coalesce(sum(copies) FILTER (WHERE Latitude IS NULL), 0) AS BIGINT) AS null_latitude,
       CAST(coalesce(sum(copies) FILTER (WHERE Longitude IS NULL), 0) AS BIGINT) AS null_longitude,
       CAST(coalesce(sum(copies) FILTER (WHERE Description IS NULL), 0) AS BIGINT) AS null_description,
       CAST(coalesce(sum(copies) FILTER (WHERE District IS NULL), 0) AS BIGINT) AS null_district,
       CAST(coalesce(sum(copies) FILTER (WHERE Description IS NOT NULL
            AND regexp_replace(Description, '^{sp}+|{sp}+$', '', 'g') = ''), 0) AS BIGINT) AS blank_descriptions,
       count(*) FILTER (WHERE ts IS NULL) AS invalid_dates,
       count(*) FILTER (WHERE lat IS NULL) AS invalid_latitude,
       count(*) FILTER (WHERE lon IS NULL) AS invalid_longitude,
       count(*) FILTER (WHERE NOT coords_ok) AS invalid_coordinates,
       count(*) FILTER (WHERE placeholder) AS placeholder_time_rows,
       count(*) FILTER (WHERE NOT required_ok) AS dropped_required_rows,
       count(*) FILTER (WHERE required_ok AND NOT district_ok) AS invalid_district_rows,
       count(*) FILTER (WHERE required_ok AND district_ok) AS clean_rows,
       CAST(sum(copies) AS BIGINT) - count(*) FILTER (WHERE required_ok AND district_ok) AS removed_rows
FROM flagged""".replace("{sp}", _SPACE)

CLEANING_REPORT_SQL = f"WITH {flagged_cte()}" + _REPORT_SELECT

QUALITY_ISSUES_SQL = f"""WITH {flagged_cte()},
report AS ({_REPORT_SELECT}),
issues AS (
  SELECT * FROM (VALUES
    (1, 'Duplicate rows'), (2, 'Blank descriptions'), (3, 'Invalid or missing dates'),
    (4, 'Invalid latitude values'), (5, 'Invalid longitude values'), (6, 'Out-of-range coordinates'),
    (7, 'Placeholder 00:00 / 12:00 time rows'), (8, 'Rows removed for required field problems'),
    (9, 'Rows removed for invalid districts')) v(position, issue)),
long AS (
  SELECT CAST(i.position AS INTEGER) AS position, i.issue,
         CAST(CASE i.position WHEN 1 THEN duplicate_rows WHEN 2 THEN blank_descriptions
              WHEN 3 THEN invalid_dates WHEN 4 THEN invalid_latitude WHEN 5 THEN invalid_longitude
              WHEN 6 THEN invalid_coordinates WHEN 7 THEN placeholder_time_rows
              WHEN 8 THEN dropped_required_rows ELSE invalid_district_rows END AS BIGINT) AS n
  FROM issues i, report)
SELECT position, issue, n, n > 0 AS shown,
       CAST(sum(CASE WHEN n > 0 THEN n ELSE 0 END) OVER () AS BIGINT) AS shown_total
FROM long ORDER BY position"""

DROP_DUPLICATE_REPORTS_SQL = """
SELECT ID, Case_Number, Date, Block, Description, Location_Description, Arrest, Domestic, Beat,
       District, Ward, Latitude, Longitude, Updated_On, count(*) AS copies
FROM crime_reports GROUP BY ALL"""

NORMALIZE_CATEGORIES_SQL = f"""
SELECT Description AS description, {_category('Description')} AS category, count(*) AS n
FROM crime_reports WHERE Description IS NOT NULL GROUP BY Description"""

COERCE_COORDINATES_SQL = f"""
WITH long AS (
  SELECT 'Latitude' AS "column", Latitude AS raw FROM crime_reports WHERE Latitude IS NOT NULL
  UNION ALL
  SELECT 'Longitude', Longitude FROM crime_reports WHERE Longitude IS NOT NULL),
counts AS (SELECT "column", raw, count(*) AS n FROM long GROUP BY ALL),
valued AS (SELECT *, {_decimal('raw')} AS value FROM counts)
SELECT "column", raw, value,
       coalesce(CASE WHEN "column" = 'Latitude' THEN value BETWEEN -90 AND 90
                     ELSE value BETWEEN -180 AND 180 END, false) AS in_range, n
FROM valued"""

PARSE_REPORT_TIMES_SQL = f"""
WITH counts AS (SELECT Date AS raw, count(*) AS n FROM crime_reports WHERE Date IS NOT NULL GROUP BY Date),
parsed AS (SELECT raw, {_time('raw')} AS ts, n FROM counts)
SELECT raw, ts, coalesce(hour(ts) IN (0, 12) AND minute(ts) = 0 AND second(ts) = 0, false) AS placeholder,
       CAST(CASE WHEN NOT coalesce(hour(ts) IN (0, 12) AND minute(ts) = 0 AND second(ts) = 0, false)
            THEN hour(ts) END AS INTEGER) AS hour,
       CAST(month(ts) AS INTEGER) AS month, n
FROM parsed"""

DISTRICT_REJECTS_SQL = f"""
WITH numbered AS (WITH {flagged_cte()}
  SELECT 'crime_reports' AS source, CAST(District AS VARCHAR) AS district_raw, count(*) AS n
  FROM flagged WHERE required_ok AND NOT district_ok GROUP BY ALL),
named AS (WITH {flagged_cte('crime_reports_named', named=True)}
  SELECT 'crime_reports_named' AS source, District AS district_raw, count(*) AS n
  FROM flagged WHERE required_ok AND NOT district_ok GROUP BY ALL)
SELECT * FROM numbered UNION ALL SELECT * FROM named"""

DISTRICT_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY d.district_no) AS INTEGER) AS position, d.district_no, d.district_name,
       coalesce((SELECT list(a.alias_name ORDER BY a.alias_name) FROM district_aliases a
                 WHERE a.district_name = d.district_name), []::VARCHAR[]) AS aliases
FROM districts d ORDER BY d.district_no"""

DATASET_SUMMARY_SQL = CLEAN_CTE + """
SELECT true AS loaded, count(*) AS rows, count(DISTINCT category) AS crime_types,
       count(DISTINCT district_name) AS districts, CAST(min(ts) AS DATE) AS date_min, CAST(max(ts) AS DATE) AS date_max
FROM clean"""

CATEGORY_LIST_SQL = CLEAN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY category COLLATE "binary") AS INTEGER) AS position, category
FROM (SELECT DISTINCT category FROM clean) ORDER BY position"""

TOP_CATEGORIES_SQL = CLEAN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, n
FROM (SELECT category, count(*) AS n FROM clean GROUP BY category)
ORDER BY rank LIMIT 20"""

CATEGORY_SHARE_SQL = CLEAN_CTE + """,
top AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, n
        FROM (SELECT category, count(*) AS n FROM clean GROUP BY category) ORDER BY rank LIMIT 20),
slices AS (SELECT CASE WHEN rank <= 7 THEN rank ELSE 8 END AS slice,
                  CASE WHEN rank <= 7 THEN category ELSE 'Other' END AS label, CAST(sum(n) AS BIGINT) AS n
           FROM top GROUP BY ALL)
SELECT CAST(slice AS INTEGER) AS slice, label, n, 100.0 * n / sum(n) OVER () AS pct,
       CAST(sum(n) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_n
FROM slices ORDER BY slice"""

HOURLY_COUNTS_SQL = CLEAN_CTE + """,
cats AS (SELECT DISTINCT category FROM clean UNION ALL SELECT NULL),
spine AS (SELECT category, CAST(h AS INTEGER) AS hour FROM cats, range(24) t(h)),
counts AS (SELECT category, hour, count(*) AS n FROM clean GROUP BY ALL
           UNION ALL SELECT NULL, hour, count(*) FROM clean GROUP BY hour)
SELECT s.category, s.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM spine s LEFT JOIN counts c ON s.category IS NOT DISTINCT FROM c.category AND s.hour = c.hour"""

DISTRICT_COUNTS_SQL = CLEAN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, district_name) AS INTEGER) AS rank, district_name, n
FROM (SELECT district_name, count(*) AS n FROM clean GROUP BY district_name) ORDER BY rank"""

_PEAKS = """peaks AS (
  SELECT category, CAST(arg_min(hour, (-n, hour)) AS INTEGER) AS peak_hour, max(n) AS n,
         CAST(sum(n) AS BIGINT) AS records
  FROM (SELECT category, hour, count(*) AS n FROM clean GROUP BY ALL) GROUP BY category)"""

PEAK_HOURS_SQL = CLEAN_CTE + ",\n" + _PEAKS + "\nSELECT * FROM peaks ORDER BY category"

TOP_DISTRICTS_SQL = CLEAN_CTE + """
SELECT category, rank, district_name, n FROM (
  SELECT category, district_name, n,
         CAST(row_number() OVER (PARTITION BY category ORDER BY n DESC, district_name) AS INTEGER) AS rank
  FROM (SELECT category, district_name, count(*) AS n FROM clean GROUP BY ALL))
WHERE rank <= 5 ORDER BY category, rank"""

TOP_DISTRICTS_AT_PEAK_HOUR_SQL = CLEAN_CTE + ",\n" + _PEAKS + """
SELECT category, hour, rank, district_name, n FROM (
  SELECT category, hour, district_name, n,
         CAST(row_number() OVER (PARTITION BY category ORDER BY n DESC, district_name) AS INTEGER) AS rank
  FROM (SELECT c.category, c.hour, c.district_name, count(*) AS n
        FROM clean c JOIN peaks p ON c.category = p.category AND c.hour = p.peak_hour
        GROUP BY c.category, c.hour, c.district_name))
WHERE rank <= 5 ORDER BY category, rank"""

_BUSIEST = """busiest AS (
  SELECT * FROM (
    SELECT category, district_name, n, district_no, avg_latitude, avg_longitude,
           CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) AS total,
           row_number() OVER (PARTITION BY category ORDER BY n DESC, district_name) AS r
    FROM (SELECT category, district_name, count(*) AS n, max(district) AS district_no,
                 avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
          FROM clean GROUP BY ALL))
  WHERE r = 1)"""

HIGHEST_RISK_DISTRICTS_SQL = CLEAN_CTE + ",\n" + _BUSIEST + """
SELECT category, district_no, district_name, n, total, round_even(100.0 * n / total * 100, 0) / 100 AS pct,
       avg_latitude, avg_longitude
FROM busiest ORDER BY category"""

DISTRICT_CENTROIDS_SQL = CLEAN_CTE + """
SELECT category, district_name, count(*) AS n, avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
FROM clean GROUP BY ALL"""

MAP_EXTENT_SQL = CLEAN_CTE + """
SELECT category, count(*) AS n, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon,
       avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM clean GROUP BY category ORDER BY category"""

DENSITY_GRID_SQL = CLEAN_CTE + """,
cells AS (SELECT category, hour, round_even(latitude * 100, 0) / 100 AS lat_bin,
                 round_even(longitude * 100, 0) / 100 AS lon_bin FROM clean),
grid AS (SELECT category, hour, lat_bin, lon_bin, count(*) AS n FROM cells GROUP BY ALL
         UNION ALL
         SELECT category, NULL, lat_bin, lon_bin, count(*) FROM cells GROUP BY category, lat_bin, lon_bin)
SELECT category, CAST(hour AS INTEGER) AS hour, lat_bin, lon_bin, n, CAST(0.62 AS DOUBLE) * n AS weight FROM grid"""

CATEGORY_DASHBOARD_SQL = CLEAN_CTE + ",\n" + _PEAKS + ",\n" + _BUSIEST + """,
per AS (SELECT category, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
               count(DISTINCT district_name) AS districts,
               count(DISTINCT (year(ts), month(ts))) AS months
        FROM clean GROUP BY category)
SELECT per.category, per.records,
       round_even(100.0 * per.records / sum(per.records) OVER () * 100, 0) / 100 AS share_pct,
       first_ts, last_ts, districts, months, p.peak_hour, p.n AS peak_n,
       b.district_name AS top_district_name, b.n AS top_n,
       round_even(100.0 * b.n / b.total * 100, 0) / 100 AS top_pct
FROM per JOIN peaks p USING (category) JOIN busiest b USING (category) ORDER BY per.category"""

NAMED_CLEANING_REPORT_SQL = f"WITH {flagged_cte('crime_reports_named', named=True)}" + _REPORT_SELECT

AREA_PATTERNS_SQL = CLEAN_CTE + """,
areas AS (
  SELECT *, 'district' AS level, CAST(district AS BIGINT) AS area FROM clean
  UNION ALL SELECT *, 'beat', CAST(Beat AS BIGINT) FROM clean
  UNION ALL SELECT *, 'ward', CAST(Ward AS BIGINT) FROM clean),
hours AS (
  SELECT category, level, area, hour, row_number() OVER (PARTITION BY category, level, area ORDER BY count(*) DESC, hour) AS k
  FROM areas WHERE hour IS NOT NULL GROUP BY category, level, area, hour),
places AS (
  SELECT category, level, area, Location_Description AS place,
         row_number() OVER (PARTITION BY category, level, area ORDER BY count(*) DESC, Location_Description) AS k
  FROM areas WHERE Location_Description IS NOT NULL GROUP BY category, level, area, Location_Description)
SELECT a.category, a.level, a.area, count(*) AS n, 100.0 * count(*) FILTER (WHERE Arrest) / count(*) AS arrest_pct,
       100.0 * count(*) FILTER (WHERE Domestic) / count(*) AS domestic_pct,
       100.0 * count(*) FILTER (WHERE dayofweek(ts) IN (0, 6)) / count(*) AS weekend_pct,
       any_value(h.hour) AS peak_hour, any_value(p.place) AS top_place
FROM areas a LEFT JOIN hours h ON h.k = 1 AND (a.category, a.level, a.area) = (h.category, h.level, h.area)
LEFT JOIN places p ON p.k = 1 AND (a.category, a.level, a.area) = (p.category, p.level, p.area)
WHERE a.area IS NOT NULL GROUP BY a.category, a.level, a.area"""
