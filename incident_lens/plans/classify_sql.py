"""Reference SQL (DuckDB dialect) for the classifier inputs and the stand-in classifier scores."""

from .cleaning_sql import CLEAN_CTE

_FRAME = """labels AS (
  SELECT category, district_name,
         CAST(dense_rank() OVER (PARTITION BY category ORDER BY district_name) - 1 AS INTEGER) AS label,
         count(*) OVER (PARTITION BY category) AS k
  FROM (SELECT DISTINCT category, district_name FROM clean)),
frame AS (
  SELECT c.category, c.ID, round_even(latitude * 100, 0) / 100 AS lat_bin,
         round_even(longitude * 100, 0) / 100 AS lon_bin, hour, month,
         CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
         CAST(CASE WHEN isodow(ts) - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         c.district_name, l.label
  FROM clean c JOIN labels l USING (category, district_name) WHERE l.k >= 2)"""

_STAND_IN = _FRAME + """,
cells AS (SELECT category, lat_bin, lon_bin, district_name, count(*) AS n FROM frame GROUP BY ALL),
best AS (
  SELECT category, lat_bin, lon_bin, district_name AS predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY category, lat_bin, lon_bin ORDER BY n DESC, district_name) AS r
    FROM cells) WHERE r = 1),
conf AS (
  SELECT c.category, c.district_name AS actual, b.predicted, CAST(sum(c.n) AS BIGINT) AS n
  FROM cells c JOIN best b USING (category, lat_bin, lon_bin) GROUP BY ALL),
names AS (SELECT DISTINCT category, district_name FROM frame),
report AS (
  SELECT nm.category, nm.district_name,
         coalesce((SELECT sum(n) FROM conf x WHERE x.category = nm.category AND x.actual = nm.district_name), 0)
           AS support,
         coalesce((SELECT sum(n) FROM conf x WHERE x.category = nm.category AND x.predicted = nm.district_name), 0)
           AS pred_n,
         coalesce((SELECT sum(n) FROM conf x WHERE x.category = nm.category AND x.actual = nm.district_name
                   AND x.predicted = nm.district_name), 0) AS tp
  FROM names nm),
pr AS (
  SELECT category, district_name, support,
         CASE WHEN pred_n = 0 THEN 0.0 ELSE tp / pred_n END AS p,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r
  FROM report),
scored AS (
  SELECT category, district_name, support, p, r,
         CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f
  FROM pr)"""

CLASSIFICATION_FRAME_SQL = CLEAN_CTE + ",\n" + _FRAME + "\nSELECT * FROM frame"

BALANCED_CLASS_WEIGHTS_SQL = CLEAN_CTE + ",\n" + _FRAME + """
SELECT category, district_name, n, sum(n) OVER (PARTITION BY category)
       / (count(*) OVER (PARTITION BY category) * n) AS weight
FROM (SELECT category, district_name, count(*) AS n FROM frame GROUP BY ALL)"""

CONFUSION_MATRIX_SQL = CLEAN_CTE + ",\n" + _STAND_IN + """
SELECT a.category, a.district_name AS actual, p.district_name AS predicted, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM names a JOIN names p ON a.category = p.category
LEFT JOIN conf c ON c.category = a.category AND c.actual = a.district_name AND c.predicted = p.district_name"""

CLASS_REPORT_SQL = CLEAN_CTE + ",\n" + _STAND_IN + """
SELECT category, district_name, 100 * p AS precision, 100 * r AS recall, 100 * f AS f1,
       CAST(support AS BIGINT) AS support
FROM scored"""

CLASSIFICATION_METRICS_SQL = CLEAN_CTE + ",\n" + _STAND_IN + """,
totals AS (SELECT category, sum(n) AS rows, sum(n) FILTER (WHERE actual = predicted) AS correct
           FROM conf GROUP BY category)
SELECT t.category, CAST(t.rows AS BIGINT) AS rows, 100.0 * coalesce(t.correct, 0) / t.rows AS accuracy,
       sum(100 * s.p * s.support) / t.rows AS precision, sum(100 * s.r * s.support) / t.rows AS recall,
       sum(100 * s.f * s.support) / t.rows AS f1
FROM totals t JOIN scored s USING (category) GROUP BY t.category, t.rows, t.correct"""
