"""Reference SQL (DuckDB dialect) stating what the report, series and table queries return.

Each constant reads the tables registered as views under their own names (service_requests,
case_categories, ...) and computes the same rows as the Spark query of the same name, the slow
and obvious way: one row per stored request, plain GROUP BY, window functions over whole rows.
The test suite runs both and compares them.
"""

from __future__ import annotations

from civicpulse.functions.labels import normalized_label_sql as _n

# One row per stored request with the derived columns every report uses.
_VIEW = f"""
v AS (
  SELECT *,
    CAST(round_even(epoch(closed_date - created_date) / 86400.0, 0) AS BIGINT) AS days,
    {_n('neighborhood')} AS nb, {_n('department')} AS dept, {_n('division')} AS divn,
    {_n('category')} AS cat, {_n('case_type')} AS ct,
    strftime(created_date, '%B') AS mname, strftime(created_date, '%Y-%m') AS ym,
    CAST(last_day(created_date) AS DATE) AS ds
  FROM service_requests)"""

_THRESHOLDS = """
th AS (SELECT cat, round_even(quantile_cont(days, 0.8) * 10, 0) / 10 AS sla_days
       FROM v GROUP BY cat)"""


def _long(cols: dict[str, str], extra: str, where: str = "TRUE") -> str:
    parts = [f"SELECT '{d}' AS dim, {c} AS item, {extra} FROM v WHERE {where}"
             for d, c in cols.items()]
    return " UNION ALL ".join(parts)


_REPORT = {"neighborhood": "nb", "department": "dept", "category": "cat"}
_SUMMARY = {"department": "dept", "category": "cat", "neighborhood": "nb"}
_ITEMS = {"category": "cat", "department": "dept", "division": "divn"}

MONTHLY_TREND_SQL = f"""
WITH {_VIEW}
SELECT 'city' AS level, CAST(NULL AS VARCHAR) AS neighborhood, ym AS year_month, count(*) AS count
FROM v WHERE created_date IS NOT NULL GROUP BY ym
UNION ALL
SELECT 'neigh', nb, ym, count(*) FROM v WHERE created_date IS NOT NULL GROUP BY nb, ym
"""

SEASONAL_TREND_SQL = f"""
WITH {_VIEW}
SELECT 'city' AS level, CAST(NULL AS VARCHAR) AS neighborhood, year(created_date) AS year,
       mname AS month_name, month(created_date) AS month_num, count(*) AS count
FROM v WHERE created_date IS NOT NULL GROUP BY 3, 4, 5
UNION ALL
SELECT 'neigh', nb, year(created_date), mname, month(created_date), count(*)
FROM v WHERE created_date IS NOT NULL GROUP BY 2, 3, 4, 5
"""

NEIGHBORHOOD_DIMENSION_COUNTS_SQL = f"""
WITH {_VIEW}, l AS ({_long(_ITEMS, 'nb, mname', "nb <> 'None' AND created_date IS NOT NULL")})
SELECT dim, item, nb AS neighborhood, mname AS month_name, count(*) AS count
FROM l GROUP BY ALL
"""

NEIGHBORHOOD_DIMENSION_COUNTS_ALL_MONTHS_SQL = f"""
WITH {_VIEW}, l AS ({_long(_ITEMS, 'nb', "nb <> 'None' AND created_date IS NOT NULL")})
SELECT dim, item, nb AS neighborhood, count(*) AS count FROM l GROUP BY ALL
"""

DIMENSION_TOTALS_SQL = f"""
WITH {_VIEW}, l AS ({_long(_ITEMS, '1 AS one', "nb <> 'None'")}),
g AS (SELECT dim, item, count(*) AS count FROM l GROUP BY ALL)
SELECT dim, item, count, row_number() OVER (PARTITION BY dim ORDER BY count DESC, item) AS rank
FROM g
"""

NEIGHBORHOOD_TOTALS_SQL = f"""
WITH {_VIEW}, g AS (SELECT nb AS neighborhood, count(*) AS count FROM v WHERE nb <> 'None'
                    GROUP BY nb)
SELECT neighborhood, count, row_number() OVER (ORDER BY count DESC, neighborhood) AS rank FROM g
"""

DISTINCT_VALUE_LISTS_SQL = f"""
WITH {_VIEW},
l AS (
  SELECT DISTINCT 'neighborhood' AS list_name, nb AS value, NULL::INT AS num FROM v
    WHERE nb <> 'None' AND nb <> ''
  UNION SELECT DISTINCT 'month_name', mname, NULL::INT FROM v WHERE created_date IS NOT NULL
  UNION SELECT DISTINCT 'year', CAST(year(created_date) AS VARCHAR), year(created_date) FROM v
    WHERE created_date IS NOT NULL
  UNION SELECT DISTINCT 'category', cat, NULL::INT FROM v WHERE cat <> 'None'
  UNION SELECT DISTINCT 'case_type', ct, NULL::INT FROM v WHERE ct <> 'None')
SELECT list_name, value,
       row_number() OVER (PARTITION BY list_name ORDER BY num NULLS LAST, value) AS position
FROM l
"""

RESOLUTION_STATS_BY_MONTH_SQL = f"""
WITH {_VIEW}, l AS ({_long(_REPORT, 'mname, days', "nb <> 'None' AND created_date IS NOT NULL")})
SELECT dim, item, mname AS month_name, avg(days) AS mean_days, median(days) AS median_days,
       max(days) AS max_days, count(days) AS volume
FROM l GROUP BY ALL
"""

RESOLUTION_STATS_ALL_MONTHS_SQL = f"""
WITH {_VIEW}, l AS ({_long(_REPORT, 'days', "nb <> 'None'")}),
g AS (SELECT dim, item, avg(days) AS mean_days, median(days) AS median_days,
             max(days) AS max_days, count(days) AS volume FROM l GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY dim ORDER BY mean_days NULLS LAST, item) AS rank FROM g
"""

CITYWIDE_RESOLUTION_KPIS_SQL = f"""
WITH {_VIEW}
SELECT mname AS month_name, avg(days) AS mean_days, median(days) AS median_days
FROM v WHERE nb <> 'None' AND created_date IS NOT NULL GROUP BY mname
UNION ALL
SELECT 'all', avg(days), median(days) FROM v WHERE nb <> 'None'
"""

FASTEST_SLOWEST_NEIGHBORHOODS_SQL = f"""
WITH {_VIEW},
m AS (SELECT mname AS month_name, nb, avg(days) AS mean_days FROM v
      WHERE nb <> 'None' AND created_date IS NOT NULL GROUP BY ALL
      UNION ALL SELECT 'all', nb, avg(days) FROM v WHERE nb <> 'None' GROUP BY nb),
r AS (SELECT *, row_number() OVER (PARTITION BY month_name ORDER BY mean_days, nb) AS lo,
             row_number() OVER (PARTITION BY month_name ORDER BY mean_days DESC, nb) AS hi
      FROM m WHERE mean_days IS NOT NULL)
SELECT a.month_name, a.nb AS fastest_neighborhood, a.mean_days AS fastest_mean_days,
       b.nb AS slowest_neighborhood, b.mean_days AS slowest_mean_days
FROM r a JOIN r b ON a.month_name = b.month_name AND a.lo = 1 AND b.hi = 1
"""

_MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august",
           "september", "october", "november", "december")
SLA_HEATMAP_SQL = f"""
WITH {_VIEW}, l AS ({_long(_REPORT, 'month(created_date) AS m, days',
                           "nb <> 'None' AND created_date IS NOT NULL")})
SELECT dim, item, {', '.join(
    f"coalesce(100.0 * sum(CASE WHEN m = {i} AND coalesce(days <= 3, false) THEN 1 ELSE 0 END)"
    f" / nullif(sum(CASE WHEN m = {i} THEN 1 ELSE 0 END), 0), 0) AS {name}"
    for i, name in enumerate(_MONTHS, start=1))}
FROM l GROUP BY dim, item
"""

RESOLUTION_TREND_SQL = f"""
WITH {_VIEW}
SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, avg(days) AS mean_days
FROM v WHERE nb <> 'None' AND created_date IS NOT NULL GROUP BY 1
"""

SLA_THRESHOLDS_SQL = f"""
WITH {_VIEW}, {_THRESHOLDS}
SELECT cat AS category, sla_days FROM th
"""

KPI_MONTHLY_SQL = f"""
WITH {_VIEW}, {_THRESHOLDS}, j AS (SELECT v.*, th.sla_days FROM v LEFT JOIN th USING (cat))
SELECT mname AS month_name, count(*) AS total, median(days) AS median_days,
       100.0 * count(*) FILTER (WHERE days <= sla_days)
         / nullif(count(*) FILTER (WHERE days IS NOT NULL AND sla_days IS NOT NULL), 0) AS sla_pct,
       count(*) / nullif(count(DISTINCT ym), 0) AS avg_per_month
FROM j WHERE created_date IS NOT NULL GROUP BY mname
UNION ALL
SELECT 'all', count(*), median(days),
       100.0 * count(*) FILTER (WHERE days <= sla_days)
         / nullif(count(*) FILTER (WHERE days IS NOT NULL AND sla_days IS NOT NULL), 0),
       count(*) / nullif(count(DISTINCT ym), 0)
FROM j
"""

SLOWEST_GROUPS_SQL = f"""
WITH {_VIEW}, l AS ({_long(_SUMMARY, 'mname, created_date, days', 'days IS NOT NULL')})
SELECT dim, item, mname AS month_name, median(days) AS median_days, count(*) AS cases
FROM l WHERE created_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT dim, item, 'all', median(days), count(*) FROM l GROUP BY dim, item
"""

SLA_RISK_SQL = f"""
WITH {_VIEW}, {_THRESHOLDS},
j AS (SELECT v.*, th.sla_days FROM v JOIN th USING (cat)
      WHERE days IS NOT NULL AND th.sla_days IS NOT NULL),
l AS (SELECT 'department' AS dim, dept AS item, * FROM j UNION ALL
      SELECT 'category', cat, * FROM j UNION ALL SELECT 'neighborhood', nb, * FROM j)
SELECT dim, item, mname AS month_name, count(*) AS cases,
       100.0 * count(*) FILTER (WHERE days <= sla_days) / count(*) AS pct_within
FROM l WHERE created_date IS NOT NULL GROUP BY dim, item, mname
UNION ALL
SELECT dim, item, 'all', count(*), 100.0 * count(*) FILTER (WHERE days <= sla_days) / count(*)
FROM l GROUP BY dim, item
"""

VOLUME_COUNTS_SQL = f"""
WITH {_VIEW},
l AS (SELECT 'category' AS group_column, cat AS group_value, mname, created_date FROM v
      UNION ALL SELECT 'department', dept, mname, created_date FROM v
      UNION ALL SELECT 'neighborhood', nb, mname, created_date FROM v)
SELECT group_column, group_value, mname AS month_name, count(*) AS count
FROM l WHERE created_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT group_column, group_value, 'all', count(*) FROM l GROUP BY group_column, group_value
"""

CATEGORY_CASE_TYPES_SQL = f"""
WITH {_VIEW}
SELECT cat AS category, list(DISTINCT ct ORDER BY ct) AS case_types,
       CAST(count(DISTINCT ct) AS INT) AS n_case_types
FROM v GROUP BY cat
"""

CITYWIDE_MONTHS_SQL = f"""
WITH {_VIEW}
SELECT ym AS year_month, ds, count(*) AS count FROM v WHERE created_date IS NOT NULL
GROUP BY ym, ds
"""

ANALYTIC_VIEW_SQL = f"""
WITH {_VIEW}
SELECT case_number, created_date, closed_date, days AS resolution_days, nb AS neighborhood,
       dept AS department, divn AS division, ct AS case_type, cat AS category, latitude,
       longitude, year(created_date) AS year, month(created_date) AS month_num,
       mname AS month_name, ym AS year_month, ds
FROM v
"""

HEADLINE_STATS_SQL = f"""
WITH {_VIEW}
SELECT count(*) AS total_requests, count(DISTINCT ym) AS months,
       count(DISTINCT nb) AS neighborhoods, avg(days) AS mean_days, median(days) AS median_days
FROM v
"""

MEAN_GROUP_SIZE_SQL = f"""
WITH {_VIEW},
l AS (SELECT 'month' AS dimension, ym AS g FROM v WHERE created_date IS NOT NULL
      UNION ALL SELECT 'neighborhood', nb FROM v UNION ALL SELECT 'department', dept FROM v
      UNION ALL SELECT 'division', divn FROM v UNION ALL SELECT 'category', cat FROM v)
SELECT dimension, count(DISTINCT g) AS groups, count(*) / count(DISTINCT g) AS mean_size
FROM l GROUP BY dimension
"""

RECENT_COUNTS_SQL = """
SELECT DATE '2026-01-12' AS as_of,
       count(*) FILTER (WHERE CAST(created_date AS DATE) = DATE '2026-01-11') AS yesterday,
       count(*) FILTER (WHERE date_trunc('month', created_date) = DATE '2026-01-01') AS this_month
FROM service_requests
"""

AVAILABLE_ITEMS_SQL = f"""
WITH {_VIEW}, d AS (SELECT DISTINCT cat AS item FROM v)
SELECT item, row_number() OVER (ORDER BY item) AS position FROM d
"""

MEAN_RESOLUTION_BY_CATEGORY_SQL = f"""
WITH {_VIEW}, g AS (SELECT category, avg(days) AS mean_days FROM v
                    WHERE category IS NOT NULL GROUP BY category)
SELECT category, mean_days,
       row_number() OVER (ORDER BY mean_days NULLS LAST, category) AS rank FROM g
"""

CATEGORY_LOOKUP_INVERSE_SQL = """
SELECT category, list(DISTINCT case_type ORDER BY case_type) AS case_types,
       CAST(count(DISTINCT case_type) AS INT) AS n_case_types
FROM case_categories GROUP BY category
"""

TOP_VALUES_SQL = f"""
WITH {_VIEW},
l AS (SELECT 'neighborhood' AS dim, nb AS value FROM v UNION ALL SELECT 'department', dept FROM v
      UNION ALL SELECT 'division', divn FROM v UNION ALL SELECT 'category', cat FROM v),
g AS (SELECT dim, value, count(*) AS count FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dim ORDER BY count DESC, value) AS rank FROM g)
SELECT * FROM r WHERE rank <= 5
"""

RESOLUTION_RANKING_SQL = f"""
WITH {_VIEW}, l AS ({_long(_REPORT, 'days', "nb <> 'None'")}),
g AS (SELECT dim, item, avg(days) AS m, median(days) AS md, count(days) AS volume
      FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dim ORDER BY m NULLS LAST, item) AS rank FROM g)
SELECT dim, rank, item, round_even(m * 10, 0) / 10 AS mean_days,
       round_even(md * 10, 0) / 10 AS median_days, volume
FROM r WHERE rank <= 15
"""

TOP_SLOWEST_SQL = f"""
WITH {_VIEW}, l AS ({_long(_SUMMARY, 'days', 'days IS NOT NULL')}),
g AS (SELECT dim, item, median(days) AS median_days, count(*) AS cases FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dim ORDER BY median_days DESC, item) AS rank
      FROM g)
SELECT dim, rank, item, median_days, cases FROM r WHERE rank <= 10
"""

TOP_SLA_RISK_SQL = f"""
WITH {_VIEW}, {_THRESHOLDS},
j AS (SELECT v.*, th.sla_days FROM v JOIN th USING (cat)
      WHERE days IS NOT NULL AND th.sla_days IS NOT NULL),
l AS (SELECT 'department' AS dim, dept AS item, * FROM j UNION ALL
      SELECT 'category', cat, * FROM j UNION ALL SELECT 'neighborhood', nb, * FROM j),
g AS (SELECT dim, item, count(*) AS cases,
             100.0 * count(*) FILTER (WHERE days <= sla_days) / count(*) AS p
      FROM l GROUP BY dim, item),
r AS (SELECT *, row_number() OVER (PARTITION BY dim ORDER BY p, item) AS rank FROM g)
SELECT dim, rank, item, cases, round_even(p * 10, 0) / 10 AS pct_within FROM r WHERE rank <= 10
"""

TOP_NEIGHBORHOOD_ITEM_MATRIX_SQL = f"""
WITH {_VIEW}, b AS (SELECT * FROM v WHERE nb <> 'None' AND created_date IS NOT NULL),
h AS (SELECT nb FROM (SELECT nb, row_number() OVER (ORDER BY count(*) DESC, nb) AS r
                      FROM b GROUP BY nb) WHERE r <= 30),
i AS (SELECT cat FROM (SELECT cat, row_number() OVER (ORDER BY count(*) DESC, cat) AS r
                       FROM b GROUP BY cat) WHERE r <= 10)
SELECT nb AS neighborhood, cat AS item, count(*) AS count FROM b
WHERE nb IN (SELECT nb FROM h) AND cat IN (SELECT cat FROM i) GROUP BY nb, cat
"""

TOP_BREAKDOWN_SQL = f"""
WITH {_VIEW}, g AS (SELECT cat AS item, count(*) AS count FROM v
                    WHERE nb <> 'None' AND created_date IS NOT NULL GROUP BY cat),
r AS (SELECT row_number() OVER (ORDER BY count DESC, item) AS rank, item, count FROM g)
SELECT * FROM r WHERE rank <= 10
"""

LAST_TWELVE_MONTHS_SQL = f"""
WITH {_VIEW}, g AS (SELECT ym AS year_month, count(*) AS count FROM v
                    WHERE created_date IS NOT NULL GROUP BY ym)
SELECT * FROM g ORDER BY year_month DESC LIMIT 12
"""

NEW_ENTITIES_SQL = """
WITH l AS (SELECT 'department' AS dimension, department AS value, year(created_date) AS y
           FROM service_requests UNION ALL
           SELECT 'division', division, year(created_date) FROM service_requests UNION ALL
           SELECT 'neighborhood', neighborhood, year(created_date) FROM service_requests)
SELECT dimension, value FROM l WHERE value IS NOT NULL AND y IS NOT NULL
GROUP BY dimension, value HAVING min(y) >= 2021
"""

RETIRED_ENTITIES_SQL = """
WITH l AS (SELECT 'department' AS dimension, department AS value, year(created_date) AS y
           FROM service_requests UNION ALL
           SELECT 'division', division, year(created_date) FROM service_requests UNION ALL
           SELECT 'neighborhood', neighborhood, year(created_date) FROM service_requests)
SELECT dimension, value FROM l WHERE value IS NOT NULL AND y IS NOT NULL
GROUP BY dimension, value HAVING min(y) < 2021 AND count(*) FILTER (WHERE y > 2021) = 0
"""

NEIGHBORHOOD_SCORECARD_SQL = f"""
WITH {_VIEW}, {_THRESHOLDS}, j AS (SELECT v.*, th.sla_days FROM v LEFT JOIN th USING (cat)),
g AS (SELECT nb AS neighborhood, count(*) AS requests, median(days) AS median_days,
             100.0 * count(*) FILTER (WHERE days <= 3) / count(*) AS pct_3day,
             100.0 * count(*) FILTER (WHERE days <= sla_days)
               / nullif(count(*) FILTER (WHERE days IS NOT NULL AND sla_days IS NOT NULL), 0)
               AS pct_target
      FROM j WHERE nb <> 'None' GROUP BY nb)
SELECT *, row_number() OVER (ORDER BY requests DESC, neighborhood) AS rank FROM g
"""

CLOSURE_RATE_SQL = f"""
WITH {_VIEW}
SELECT ds, count(*) AS requests, count(closed_date) AS closed,
       count(closed_date) / count(*) AS rate
FROM v WHERE created_date IS NOT NULL GROUP BY ds
"""

APPLY_RETENTION_SQL = """
SELECT * FROM service_requests
WHERE created_date IS NULL OR created_date >= TIMESTAMP '2017-01-01 00:00:00'
"""

REFRESH_CHECKS_SQL = """
WITH m AS (SELECT CAST(last_day(created_date) AS DATE) AS ds, count(*) AS requests,
                  count(*) FILTER (WHERE closed_date < created_date) AS neg
           FROM service_requests WHERE created_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(last_day(d) AS DATE) AS ds FROM range(
          (SELECT date_trunc('month', min(ds)) FROM m),
          (SELECT date_trunc('month', max(ds)) FROM m) + INTERVAL 1 MONTH,
          INTERVAL 1 MONTH) t(d)),
c AS (SELECT cal.ds, coalesce(m.requests, 0) AS requests, coalesce(m.neg, 0) AS neg
      FROM cal LEFT JOIN m USING (ds)),
r AS (SELECT *, requests / nullif(lag(requests) OVER (ORDER BY ds), 0) AS ratio FROM c)
SELECT strftime(ds, '%Y-%m') AS year_month, requests, requests = 0 AS missing,
       neg AS negative_durations, ratio,
       CASE WHEN requests = 0 THEN 'missing' WHEN ratio >= 1.5 THEN 'spike'
            WHEN ratio <= 1 / 1.5 THEN 'drop' END AS flag
FROM r
"""

_CUBE_LEVELS = (
    ("citywide", "'CITYWIDE'", "'ALL'", "'ALL'", "'ALL'"),
    ("department", "'CITYWIDE'", "dept", "'ALL'", "'ALL'"),
    ("division", "'CITYWIDE'", "'ALL'", "divn", "'ALL'"),
    ("category", "'CITYWIDE'", "'ALL'", "'ALL'", "cat"),
    ("neighborhood", "nb", "'ALL'", "'ALL'", "'ALL'"),
    ("neighborhood_department", "nb", "dept", "'ALL'", "'ALL'"),
    ("neighborhood_division", "nb", "'ALL'", "divn", "'ALL'"),
    ("neighborhood_category", "nb", "'ALL'", "'ALL'", "cat"),
)


def _cube(source: str, value: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{lvl}' AS level, {n} AS neighborhood, {d} AS department, {dv} AS division, "
        f"{c} AS category, ds, {value} AS y FROM {source} GROUP BY ALL"
        for lvl, n, d, dv, c in _CUBE_LEVELS)


VOLUME_CUBE_SQL = f"""
WITH {_VIEW}, b AS (SELECT * FROM v WHERE ds IS NOT NULL
                    AND ds < (SELECT max(ds) FROM v WHERE ds IS NOT NULL))
{_cube('b', 'count(*)')}
"""

SEVERITY_CUBE_SQL = f"""
WITH {_VIEW},
cap AS (SELECT quantile_cont(days, 0.95) AS c FROM v),
capped AS (SELECT v.*, CASE WHEN days > c THEN c ELSE days END AS y0 FROM v, cap),
kept AS (SELECT * FROM capped WHERE ds IS NOT NULL AND ds <= last_day(
           (SELECT max(ds) FROM v WHERE ds IS NOT NULL) - INTERVAL 2 MONTH)),
med AS (SELECT ct, median(y0) AS m FROM kept WHERE y0 IS NOT NULL GROUP BY ct),
b AS (SELECT kept.*, coalesce(y0, med.m) AS yy FROM kept LEFT JOIN med USING (ct)
      WHERE coalesce(y0, med.m) IS NOT NULL)
{_cube('b', 'avg(yy)')}
"""

LOW_VOLUME_MONTHS_SQL = f"""
WITH {_VIEW}, b AS (SELECT * FROM v WHERE ds IS NOT NULL
                    AND ds < (SELECT max(ds) FROM v WHERE ds IS NOT NULL))
SELECT ds, count(*) AS count FROM b GROUP BY ds HAVING count(*) < 1000
"""

_VOLUME_CUBE_CTE = f"""{_VIEW}, b AS (SELECT * FROM v WHERE ds IS NOT NULL
                    AND ds < (SELECT max(ds) FROM v WHERE ds IS NOT NULL)),
cube AS ({_cube('b', 'count(*)')})"""

HOLDOUT_SPLIT_SQL = f"""
WITH {_VOLUME_CUBE_CTE}
SELECT *, row_number() OVER (PARTITION BY level, neighborhood, department, division, category
                             ORDER BY ds DESC) <= 6 AS is_test
FROM cube
"""

STRICT_CENTERED_MEAN_SQL = f"""
WITH {_VOLUME_CUBE_CTE}
SELECT *, CASE WHEN count(y) OVER w = 3 THEN avg(y) OVER w END AS centered_mean
FROM cube
WINDOW w AS (PARTITION BY level, neighborhood, department, division, category ORDER BY ds
             ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
"""

VOLUME_SERIES_GAP_FILL_SQL = f"""
WITH {_VOLUME_CUBE_CTE},
low AS (SELECT ds FROM cube WHERE level = 'citywide' AND y < 1000),
obs AS (SELECT * FROM cube WHERE ds NOT IN (SELECT ds FROM low)),
span AS (SELECT level, neighborhood, department, division, category, min(ds) AS a, max(ds) AS z
         FROM obs GROUP BY ALL),
cal AS (SELECT level, neighborhood, department, division, category,
               CAST(last_day(d) AS DATE) AS ds
        FROM span, range(date_trunc('month', a), date_trunc('month', z) + INTERVAL 1 MONTH,
                         INTERVAL 1 MONTH) t(d))
SELECT cal.*, coalesce(obs.y, 0) AS y
FROM cal LEFT JOIN obs USING (level, neighborhood, department, division, category, ds)
WHERE cal.ds NOT IN (SELECT ds FROM low)
"""

MONTHLY_RESAMPLE_FLOOR_SQL = f"""
WITH {_VIEW},
c AS (SELECT 'CITYWIDE' AS series, ds, count(*) AS y, 1000 AS f FROM v WHERE ds IS NOT NULL
      GROUP BY ds
      UNION ALL SELECT nb, ds, count(*), 50 FROM v WHERE ds IS NOT NULL GROUP BY nb, ds),
k AS (SELECT * FROM c WHERE y > f)
SELECT series, ds, y FROM k
WHERE ds < (SELECT max(ds) FROM k k2 WHERE k2.series = k.series)
"""

SERIES_TREND_AND_CHANGE_SQL = f"""
WITH {_VIEW},
b AS (SELECT * FROM v WHERE ds IS NOT NULL AND ds < (SELECT max(ds) FROM v WHERE ds IS NOT NULL)),
cap AS (SELECT quantile_cont(days, 0.95) AS c FROM v),
capped AS (SELECT v.*, CASE WHEN days > c THEN c ELSE days END AS y0 FROM v, cap),
kept AS (SELECT * FROM capped WHERE ds IS NOT NULL AND ds <= last_day(
           (SELECT max(ds) FROM v WHERE ds IS NOT NULL) - INTERVAL 2 MONTH)),
med AS (SELECT ct, median(y0) AS m FROM kept WHERE y0 IS NOT NULL GROUP BY ct),
s AS (SELECT kept.*, coalesce(y0, med.m) AS yy FROM kept LEFT JOIN med USING (ct)
      WHERE coalesce(y0, med.m) IS NOT NULL),
both_ AS (SELECT 'volume' AS kind, level, neighborhood, department, division, category, ds,
                 CAST(y AS DOUBLE) AS y FROM ({_cube('b', 'count(*)')})
          UNION ALL
          SELECT 'severity', level, neighborhood, department, division, category, ds, y
          FROM ({_cube('s', 'avg(yy)')})),
w AS (SELECT *, lag(y) OVER (PARTITION BY kind, level, neighborhood, department, division,
                             category ORDER BY ds) AS prev,
             avg(y) OVER (PARTITION BY kind, level, neighborhood, department, division, category
                          ORDER BY ds ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS t3,
             avg(y) OVER (PARTITION BY kind, level, neighborhood, department, division, category
                          ORDER BY ds ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS t2
      FROM both_)
SELECT kind, level, neighborhood, department, division, category, ds, y,
       CASE WHEN kind = 'volume' THEN t3 ELSE t2 END AS rolling_trend,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 AND y = 0 THEN 0.0
            WHEN prev = 0 THEN 'infinity'::DOUBLE ELSE (y - prev) / prev * 100 END AS pct_change
FROM w
"""

_SEVERITY_CTES = f"""{_VIEW},
vb AS (SELECT * FROM v WHERE ds IS NOT NULL AND ds < (SELECT max(ds) FROM v WHERE ds IS NOT NULL)),
low AS (SELECT ds FROM vb GROUP BY ds HAVING count(*) < 1000),
cap AS (SELECT quantile_cont(days, 0.95) AS c FROM v),
capped AS (SELECT v.*, CASE WHEN days > c THEN c ELSE days END AS y0 FROM v, cap),
kept AS (SELECT * FROM capped WHERE ds IS NOT NULL AND ds <= last_day(
           (SELECT max(ds) FROM v WHERE ds IS NOT NULL) - INTERVAL 2 MONTH)),
med AS (SELECT ct, median(y0) AS m FROM kept WHERE y0 IS NOT NULL GROUP BY ct),
b AS (SELECT kept.*, coalesce(y0, med.m) AS yy FROM kept LEFT JOIN med USING (ct)
      WHERE coalesce(y0, med.m) IS NOT NULL),
sev AS ({_cube('b', 'avg(yy)')})"""

SEVERITY_SERIES_GAP_FILL_SQL = f"""
WITH {_SEVERITY_CTES},
obs AS (SELECT * FROM sev WHERE level = 'citywide' OR ds NOT IN (SELECT ds FROM low)),
span AS (SELECT level, neighborhood, department, division, category, min(ds) AS a, max(ds) AS z
         FROM obs GROUP BY ALL),
cal AS (SELECT level, neighborhood, department, division, category,
               CAST(last_day(d) AS DATE) AS ds
        FROM span, range(date_trunc('month', a), date_trunc('month', z) + INTERVAL 1 MONTH,
                         INTERVAL 1 MONTH) t(d)),
j AS (SELECT cal.*, obs.y FROM cal
      LEFT JOIN obs USING (level, neighborhood, department, division, category, ds)
      WHERE cal.level = 'citywide' OR cal.ds NOT IN (SELECT ds FROM low)),
i AS (SELECT *, row_number() OVER (PARTITION BY level, neighborhood, department, division,
                                   category ORDER BY ds) AS i FROM j),
w AS (SELECT *,
        last_value(y IGNORE NULLS) OVER p AS py,
        last_value(CASE WHEN y IS NOT NULL THEN i END IGNORE NULLS) OVER p AS pi,
        first_value(y IGNORE NULLS) OVER n AS ny,
        first_value(CASE WHEN y IS NOT NULL THEN i END IGNORE NULLS) OVER n AS ni
      FROM i
      WINDOW p AS (PARTITION BY level, neighborhood, department, division, category ORDER BY ds
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             n AS (PARTITION BY level, neighborhood, department, division, category ORDER BY ds
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT level, neighborhood, department, division, category, ds,
       CAST(CASE WHEN y IS NOT NULL THEN y WHEN py IS NULL THEN ny WHEN ny IS NULL THEN py
            ELSE py + (ny - py) * (i - pi) / (ni - pi) END AS DOUBLE) AS y
FROM w
"""

CLOSURE_TIME_WITH_OPEN_REQUESTS_SQL = f"""
WITH {_VIEW},
r AS (
  SELECT *, coalesce(closed_date <= TIMESTAMP '2026-01-12 06:00:00', FALSE) AS done FROM v
  WHERE created_date <= TIMESTAMP '2026-01-12 06:00:00'),
w AS (
  SELECT level, item, done, CASE WHEN done THEN greatest(days, 0) ELSE CAST(round_even(
           epoch(TIMESTAMP '2026-01-12 06:00:00' - created_date) / 86400.0, 0) AS BIGINT) END AS t
  FROM (SELECT 'citywide' AS level, 'ALL' AS item, * FROM r
        UNION ALL SELECT 'department', dept, * FROM r
        UNION ALL SELECT 'category', cat, * FROM r
        UNION ALL SELECT 'neighborhood', nb, * FROM r)),
c AS (SELECT level, item, t, count(*) AS n, count(*) FILTER (done) AS c FROM w GROUP BY ALL),
s AS (
  SELECT a.level, a.item, a.t, a.n, a.c, a.c / sum(b.n) AS gone
  FROM c a JOIN c b ON a.level = b.level AND a.item = b.item AND b.t >= a.t
  GROUP BY a.level, a.item, a.t, a.n, a.c),
p AS (
  SELECT a.level, a.item, a.t, a.n, a.c, product(1 - b.gone) AS still
  FROM s a JOIN s b ON a.level = b.level AND a.item = b.item AND b.t <= a.t
  GROUP BY a.level, a.item, a.t, a.n, a.c)
SELECT level, item, sum(n) AS requests, sum(n - c) AS still_open,
       min(t) FILTER (still <= 0.5 + 1e-9) AS median_days,
       100 * (1 - coalesce(min(still) FILTER (t <= 3), 1)) AS pct_closed_3,
       100 * (1 - coalesce(min(still) FILTER (t <= 30), 1)) AS pct_closed_30
FROM p GROUP BY level, item
"""

NEIGHBORHOOD_WAIT_FOR_SAME_MIX_SQL = f"""
WITH {_VIEW},
e AS (SELECT nb, days, avg(days) OVER (PARTITION BY ct) AS expected FROM v WHERE days IS NOT NULL)
SELECT nb AS neighborhood, count(*) AS resolved, avg(days) AS mean_days, avg(expected) AS expected_days,
       avg(days) - avg(expected) AS excess_days
FROM e WHERE nb <> 'None' GROUP BY nb
"""

CATEGORY_CLUSTERS_SQL = f"""
WITH {_VIEW},
r AS (SELECT cat, CAST(floor(latitude * 128) AS INT) AS y, CAST(floor(longitude * 128) AS INT) AS x
      FROM v WHERE isfinite(latitude) AND isfinite(longitude)),
c AS (SELECT cat, y, x, count(*) AS n FROM r GROUP BY ALL),
k AS (
  SELECT cat, y, x, n,
         (SELECT sum(o.n) FROM c o WHERE o.cat = c.cat AND abs(o.y - c.y) <= 1 AND abs(o.x - c.x) <= 1) AS near,
         (SELECT sum(o.n) FROM c o WHERE abs(o.y - c.y) <= 1 AND abs(o.x - c.x) <= 1) AS all_near,
         (SELECT sum(o.n) FROM c o WHERE o.cat = c.cat) / (SELECT count(*) FROM r) AS share
  FROM c)
SELECT cat AS category, y AS cell_y, x AS cell_x, n AS requests, near AS nearby, all_near * share AS expected,
       (near - all_near * share) / sqrt(near) AS score,
       (near - all_near * share) / sqrt(near) >= 3 - 1e-9 AS cluster
FROM k
"""

ORACLE_SQL: dict[str, str] = {
    "monthly_trend": MONTHLY_TREND_SQL,
    "seasonal_trend": SEASONAL_TREND_SQL,
    "neighborhood_dimension_counts": NEIGHBORHOOD_DIMENSION_COUNTS_SQL,
    "neighborhood_dimension_counts_all_months": NEIGHBORHOOD_DIMENSION_COUNTS_ALL_MONTHS_SQL,
    "dimension_totals": DIMENSION_TOTALS_SQL,
    "neighborhood_totals": NEIGHBORHOOD_TOTALS_SQL,
    "distinct_value_lists": DISTINCT_VALUE_LISTS_SQL,
    "resolution_stats_by_month": RESOLUTION_STATS_BY_MONTH_SQL,
    "resolution_stats_all_months": RESOLUTION_STATS_ALL_MONTHS_SQL,
    "citywide_resolution_kpis": CITYWIDE_RESOLUTION_KPIS_SQL,
    "fastest_slowest_neighborhoods": FASTEST_SLOWEST_NEIGHBORHOODS_SQL,
    "sla_heatmap": SLA_HEATMAP_SQL,
    "resolution_trend": RESOLUTION_TREND_SQL,
    "sla_thresholds": SLA_THRESHOLDS_SQL,
    "kpi_monthly": KPI_MONTHLY_SQL,
    "slowest_groups": SLOWEST_GROUPS_SQL,
    "sla_risk": SLA_RISK_SQL,
    "volume_counts": VOLUME_COUNTS_SQL,
    "category_case_types": CATEGORY_CASE_TYPES_SQL,
    "citywide_months": CITYWIDE_MONTHS_SQL,
    "analytic_view": ANALYTIC_VIEW_SQL,
    "headline_stats": HEADLINE_STATS_SQL,
    "mean_group_size": MEAN_GROUP_SIZE_SQL,
    "recent_counts": RECENT_COUNTS_SQL,
    "available_items": AVAILABLE_ITEMS_SQL,
    "mean_resolution_by_category": MEAN_RESOLUTION_BY_CATEGORY_SQL,
    "category_lookup_inverse": CATEGORY_LOOKUP_INVERSE_SQL,
    "top_values": TOP_VALUES_SQL,
    "resolution_ranking": RESOLUTION_RANKING_SQL,
    "top_slowest": TOP_SLOWEST_SQL,
    "top_sla_risk": TOP_SLA_RISK_SQL,
    "top_neighborhood_item_matrix": TOP_NEIGHBORHOOD_ITEM_MATRIX_SQL,
    "top_breakdown": TOP_BREAKDOWN_SQL,
    "last_twelve_months": LAST_TWELVE_MONTHS_SQL,
    "new_entities": NEW_ENTITIES_SQL,
    "retired_entities": RETIRED_ENTITIES_SQL,
    "neighborhood_scorecard": NEIGHBORHOOD_SCORECARD_SQL,
    "closure_rate": CLOSURE_RATE_SQL,
    "closure_time_with_open_requests": CLOSURE_TIME_WITH_OPEN_REQUESTS_SQL,
    "neighborhood_wait_for_same_mix": NEIGHBORHOOD_WAIT_FOR_SAME_MIX_SQL,
    "category_clusters": CATEGORY_CLUSTERS_SQL,
    "refresh_checks": REFRESH_CHECKS_SQL,
    "volume_cube": VOLUME_CUBE_SQL,
    "severity_cube": SEVERITY_CUBE_SQL,
    "low_volume_months": LOW_VOLUME_MONTHS_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "strict_centered_mean": STRICT_CENTERED_MEAN_SQL,
    "volume_series_gap_fill": VOLUME_SERIES_GAP_FILL_SQL,
    "monthly_resample_floor": MONTHLY_RESAMPLE_FLOOR_SQL,
    "series_trend_and_change": SERIES_TREND_AND_CHANGE_SQL,
    "severity_series_gap_fill": SEVERITY_SERIES_GAP_FILL_SQL,
}

FORECAST_FALLBACK_SERIES_SQL = f"""
WITH vg AS ({VOLUME_SERIES_GAP_FILL_SQL}),
sg AS ({SEVERITY_SERIES_GAP_FILL_SQL}),
v AS (SELECT 'volume' AS kind, level, neighborhood, department, division, category,
             count(*) AS rows, CASE WHEN count(*) < 12 THEN 'short'
                                    WHEN min(y) = max(y) THEN 'constant' END AS reason
      FROM vg GROUP BY ALL),
s AS (SELECT 'severity' AS kind, level, neighborhood, department, division, category,
             count(*) AS rows, CASE WHEN count(*) < 6 THEN 'short' END AS reason
      FROM sg GROUP BY ALL)
SELECT * FROM v WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM s WHERE reason IS NOT NULL
"""

ORACLE_SQL["forecast_fallback_series"] = FORECAST_FALLBACK_SERIES_SQL
