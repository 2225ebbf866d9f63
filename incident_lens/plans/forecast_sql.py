"""Reference SQL (DuckDB dialect) for the series, risk and forecast-page jobs.

Each constant states what the job of the same name returns, over views
named after the stored tables; the tests compare the Spark jobs with them.
"""

from .cleaning_sql import CLEAN_CTE

_MONTHLY = """monthly AS (
  SELECT category, district_name, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         count(*) AS n, avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
  FROM clean GROUP BY ALL)"""

_CODES = """codes AS (
  SELECT category, district_name,
         CAST(dense_rank() OVER (PARTITION BY category ORDER BY district_name) - 1 AS INTEGER) AS district_code
  FROM (SELECT DISTINCT category, district_name FROM monthly))"""

_FEATURES = """lagged AS (
  SELECT *, CAST(lag(n) OVER (PARTITION BY category, district_name ORDER BY year, month) AS DOUBLE) AS prev,
         avg(n) OVER (PARTITION BY category, district_name ORDER BY year, month
                      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3_crime
  FROM monthly),
filled AS (
  SELECT *, coalesce(prev, avg(prev) OVER (PARTITION BY category, district_name)) AS prev_month_crime,
         coalesce(n / prev - 1, 0) AS growth_rate
  FROM lagged),
features AS (
  SELECT f.category, f.district_name, year, month, n, sin(2 * pi() * month / 12) AS month_sin,
         cos(2 * pi() * month / 12) AS month_cos, CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter,
         prev_month_crime, ma3_crime, growth_rate, avg_lat, avg_lon, c.district_code
  FROM filled f JOIN codes c USING (category, district_name)
  WHERE prev_month_crime IS NOT NULL)"""

_BASE = CLEAN_CTE + ",\n" + _MONTHLY + ",\n" + _CODES

MONTHLY_SERIES_SQL = _BASE + "\nSELECT * FROM monthly"

DISTRICT_CODES_SQL = _BASE + "\nSELECT * FROM codes"

FORECAST_FEATURES_SQL = _BASE + ",\n" + _FEATURES + "\nSELECT * FROM features"

LATEST_STATE_SQL = _BASE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY category, district_name ORDER BY year DESC, month DESC) AS r
           FROM monthly)
SELECT category, district_name, count(*) AS months,
       CAST(max(year) FILTER (WHERE r = 1) AS INTEGER) AS last_year,
       CAST(max(month) FILTER (WHERE r = 1) AS INTEGER) AS last_month,
       max(n) FILTER (WHERE r = 1) AS last_n,
       avg(n) FILTER (WHERE r <= 3) AS ma3_last,
       coalesce((max(n) FILTER (WHERE r = 1) - max(n) FILTER (WHERE r = 2))
                / CAST(max(n) FILTER (WHERE r = 2) AS DOUBLE), 0) AS growth_last
FROM ranked GROUP BY category, district_name"""

CHRONOLOGICAL_SPLIT_SQL = _BASE + ",\n" + _FEATURES + """,
ordered AS (
  SELECT category, district_name, year, month,
         CAST(row_number() OVER (PARTITION BY category ORDER BY year, month, district_name) AS INTEGER) AS seq,
         count(*) OVER (PARTITION BY category) AS total
  FROM features),
cut AS (SELECT *, greatest(CAST(floor(0.8 * total) AS BIGINT), 1) AS k FROM ordered)
SELECT category, district_name, year, month, seq,
       CASE WHEN seq <= CASE WHEN k >= total THEN total - 1 ELSE k END THEN 'train' ELSE 'test' END AS side
FROM cut"""

RISK_THRESHOLDS_SQL = _BASE + ",\n" + _FEATURES + """
SELECT category, count(*) AS rows, quantile_cont(n, 0.33) AS p33, quantile_cont(n, 0.66) AS p66
FROM features GROUP BY category"""

AVAILABLE_DISTRICTS_SQL = CLEAN_CTE + """
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY d.district_no) AS INTEGER) AS position,
       d.district_no, d.district_name
FROM (SELECT DISTINCT category, district_name FROM clean) c JOIN districts d USING (district_name)"""

FORECAST_DEFAULTS_SQL = CLEAN_CTE + """,
first_cat AS (SELECT min(category) AS category FROM clean)
SELECT c.category, min(district) AS district_no, arg_min(district_name, district) AS district_name,
       CAST(month(max(ts)) AS INTEGER) AS month, CAST(year(max(ts)) + 1 AS INTEGER) AS year
FROM clean c JOIN first_cat f USING (category) GROUP BY c.category"""

RESOLVE_DISTRICT_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, district, trim(district) AS t,
         CASE WHEN regexp_full_match(trim(district), '[0-9]+') THEN TRY_CAST(trim(district) AS DECIMAL(38,0)) END AS num
  FROM dashboard_requests
  WHERE route IN ('/api/hotspot/forecast', '/api/hotspot/apply-model', '/api/predict-future-hotspot',
                  '/predict-future-hotspot')),
j AS (
  SELECT r.*, d1.district_no AS no1, d1.district_name AS name1, d2.district_no AS no2, d2.district_name AS name2
  FROM r LEFT JOIN districts d1 ON r.num = d1.district_no
         LEFT JOIN districts d2 ON r.num IS NULL AND r.t = d2.district_name),
e AS (
  SELECT *, CASE WHEN district IS NULL THEN 'District is required.'
                 WHEN num IS NOT NULL AND no1 IS NULL THEN 'Unknown district number: ' || CAST(num AS VARCHAR)
                 WHEN num IS NULL AND no2 IS NULL THEN 'Unknown district: ' || district END AS error
  FROM j)
SELECT request_id, district, CASE WHEN error IS NULL THEN coalesce(no1, no2) END AS district_no,
       CASE WHEN error IS NULL THEN coalesce(name1, name2) END AS district_name, error
FROM e ORDER BY request_id"""
