"""DuckDB reference SQL for the published forecast queries."""

from plugcast.queries.common_sql import ALL_HOURS, RUN_VALUES, TYPED_CHARGERS

_RESULT_SERIES_KEY_SQL = "busi_id, sta_id, charg_typ"

_SCORED_CTES = f"""{ALL_HOURS}, {RUN_VALUES},
scored AS (
    SELECT *, charg_hr - y AS miss
    FROM (SELECT *, min(crtr_ymd) OVER (PARTITION BY {_RESULT_SERIES_KEY_SQL}, reg_dt) AS run_start FROM run_values)
    JOIN (SELECT *, chrgr_typ AS charg_typ FROM observed) USING ({_RESULT_SERIES_KEY_SQL}, ds)
)"""

_ERROR_METRICS = """count(*) AS n_hours, sum(y) AS actual_minutes, sum(charg_hr) AS forecast_minutes,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae"""

PUBLISHED_LATEST = f"""
WITH {RUN_VALUES} SELECT crtr_ymd, crtr_hr, {_RESULT_SERIES_KEY_SQL}, charg_hr, reg_dt, runs FROM newest
"""

PUBLISHED_ACCURACY = f"""
WITH {_SCORED_CTES}
SELECT {_RESULT_SERIES_KEY_SQL}, reg_dt, {_ERROR_METRICS},
       CASE WHEN max(y) > min(y) THEN 1 - avg(miss * miss) / var_pop(y) END AS r2
FROM scored GROUP BY {_RESULT_SERIES_KEY_SQL}, reg_dt
"""

PUBLISHED_ERROR_BY_LEAD = f"""
WITH {_SCORED_CTES}
SELECT charg_typ, (crtr_ymd - run_start + 1)::INT AS lead_day,
       count(DISTINCT [busi_id, sta_id, reg_dt]) AS n_runs, {_ERROR_METRICS}
FROM scored GROUP BY ALL
"""

PUBLISHED_REVISIONS = f"""
WITH {RUN_VALUES},
runs AS (
    SELECT *, lag(reg_dt) OVER (PARTITION BY {_RESULT_SERIES_KEY_SQL} ORDER BY reg_dt) AS prev_reg_dt
    FROM (SELECT DISTINCT {_RESULT_SERIES_KEY_SQL}, reg_dt FROM run_values)
),
shared AS (
    SELECT {_RESULT_SERIES_KEY_SQL}, n.reg_dt, p.reg_dt AS prev_reg_dt, p.charg_hr AS earlier, n.charg_hr AS later
    FROM run_values n JOIN run_values p USING ({_RESULT_SERIES_KEY_SQL}, crtr_ymd, crtr_hr)
)
SELECT {_RESULT_SERIES_KEY_SQL}, reg_dt, prev_reg_dt, count(later) AS shared_hours, sum(earlier) AS prev_minutes,
       sum(later) AS new_minutes, avg(abs(later - earlier)) AS mean_abs_change,
       max(abs(later - earlier)) AS max_abs_change
FROM runs LEFT JOIN shared USING ({_RESULT_SERIES_KEY_SQL}, reg_dt, prev_reg_dt)
WHERE prev_reg_dt IS NOT NULL GROUP BY ALL
"""

PUBLISHED_OVER_CAPACITY = f"""
WITH {TYPED_CHARGERS}, {RUN_VALUES},
caps AS (SELECT busi_id, sta_id, chrgr_typ AS charg_typ, 60 * chrgr_cnt::DOUBLE AS cap_minutes FROM sizes)
SELECT {_RESULT_SERIES_KEY_SQL}, reg_dt, count(*) AS n_hours, max(charg_hr) AS peak_minutes, cap_minutes,
       sum((charg_hr > cap_minutes)::INT)::BIGINT AS hours_over,
       sum((charg_hr > cap_minutes)::INT * (charg_hr - cap_minutes)) AS excess_minutes,
       min(crtr_ymd) FILTER (charg_hr > cap_minutes) AS first_day_over
FROM run_values LEFT JOIN caps USING ({_RESULT_SERIES_KEY_SQL}) GROUP BY ALL
"""

PUBLISHED_DEMAND_ROLLUP = f"""
WITH {RUN_VALUES},
levels AS (
    SELECT unnest(['station', 'operator', 'network']) AS level,
           unnest([busi_id, busi_id, NULL]) AS busi_id, unnest([sta_id, NULL, NULL]) AS sta_id,
           [newest.busi_id, newest.sta_id] AS station, charg_typ, crtr_ymd, crtr_hr, charg_hr
    FROM newest
),
totals AS (
    SELECT *, sum(charg_hr) OVER (PARTITION BY level, {_RESULT_SERIES_KEY_SQL}, crtr_ymd, crtr_hr) AS hour_total FROM levels
)
SELECT level, {_RESULT_SERIES_KEY_SQL}, crtr_ymd, count(DISTINCT station) AS n_series, sum(charg_hr) AS minutes,
       max(hour_total) AS peak_minutes
FROM totals GROUP BY ALL
"""
