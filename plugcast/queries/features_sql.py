"""DuckDB reference SQL for the feature queries."""

from plugcast.queries.common_sql import (
    ALL_HOURS,
    CALENDAR_COLUMNS,
    HOLIDAY_WINDOWS,
    HOURS_TO_CUTOFF,
    LAG_COLUMNS,
    SERIES_KEY_SQL,
    build_series_hours_ctes,
    zero_fill_sql,
)
from plugcast.schemas import MEASURE_COLUMNS

DAILY_SERIES_ROLLUP = f"""
WITH {ALL_HOURS}
SELECT {SERIES_KEY_SQL}, std_date, count(*) AS usage_rows,
       {", ".join(f"sum({zero_fill_sql(name)}) AS {name}" for name in MEASURE_COLUMNS)}
FROM counted GROUP BY ALL
"""

HOURLY_FEATURES = f"""
WITH {ALL_HOURS}
SELECT {SERIES_KEY_SQL}, ds, y, {CALENDAR_COLUMNS}, {LAG_COLUMNS} FROM hourly
"""

HOURLY_FEATURES_OBSERVED_DAYS = f"""
WITH {ALL_HOURS},
totals AS (SELECT {SERIES_KEY_SQL}, std_date, sum({zero_fill_sql("dd_charg_hr")}) AS dd_charg_hr FROM counted GROUP BY ALL)
SELECT {SERIES_KEY_SQL}, ds, y, dd_charg_hr, {CALENDAR_COLUMNS}, {LAG_COLUMNS}
FROM observed JOIN totals USING ({SERIES_KEY_SQL}, std_date)
"""

HOURLY_FEATURES_FROM_DATE = f"{HOURLY_FEATURES} WHERE ds >= DATE '2025-06-01'"

HOURLY_FEATURES_INCREMENTAL = f"""
WITH earlier AS (
    WITH {build_series_hours_ctes("loaded_ts IS NULL OR loaded_ts < DATE '2025-12-01'")}
    SELECT {SERIES_KEY_SQL}, ds, y, {LAG_COLUMNS} FROM hourly
),
merged AS ({HOURLY_FEATURES})
SELECT {SERIES_KEY_SQL}, ds, m.y, m.prev_day, m.prev_week,
       CASE WHEN e.y IS NULL THEN 'inserted'
            WHEN greatest(abs(m.y - e.y), abs(m.prev_day - e.prev_day),
                          abs(m.prev_week - e.prev_week)) > 0.000001 THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged m LEFT JOIN earlier e USING ({SERIES_KEY_SQL}, ds)
"""

HOURLY_MEAN_IMPUTATION = f"""
WITH {ALL_HOURS},
reported AS (SELECT {SERIES_KEY_SQL}, ds, sum(cell) AS y0 FROM cells WHERE NOT isnan(cell) GROUP BY ALL),
by_month AS (
    SELECT *, coalesce(y0, avg(y0) OVER (PARTITION BY {SERIES_KEY_SQL}, month(ds), isodow(ds), hour(ds))) AS y1
    FROM grid LEFT JOIN reported USING ({SERIES_KEY_SQL}, ds)
),
by_weekday AS (
    SELECT *, coalesce(y1, avg(y1) OVER (PARTITION BY {SERIES_KEY_SQL}, isodow(ds), hour(ds))) AS y2 FROM by_month
),
by_hour AS (SELECT *, coalesce(y2, avg(y2) OVER (PARTITION BY {SERIES_KEY_SQL}, hour(ds))) AS y3 FROM by_weekday)
SELECT {SERIES_KEY_SQL}, ds, coalesce(y3, 0) AS y, (4 - list_count([y0, y1, y2, y3]))::INT AS fill_level
FROM by_hour
"""

SERIES_HOLIDAY_WINDOWS = f"""
WITH {ALL_HOURS}, {HOLIDAY_WINDOWS}
SELECT {SERIES_KEY_SQL}, ds, holiday, lower_window, upper_window
FROM spans JOIN windows ON year(ds) BETWEEN year(first_ds) AND year(last_ds)
"""

HOURLY_HOLIDAY_LABELS = f"""
WITH {ALL_HOURS}, {HOLIDAY_WINDOWS}, on_day AS (SELECT *, ds::DATE AS std_date FROM hourly)
SELECT {SERIES_KEY_SQL}, ds, y, std_date IN (SELECT ds FROM holiday_calendar) AS is_holiday,
       coalesce((SELECT list_sort(list(holiday || ':' || (std_date - w.ds))) FROM windows w
                 WHERE std_date - w.ds BETWEEN lower_window AND upper_window), []) AS labels
FROM on_day
"""

FUTURE_FRAME = f"""
WITH {HOURS_TO_CUTOFF}
SELECT {SERIES_KEY_SQL}, ds, y IS NULL AS is_future, {CALENDAR_COLUMNS}, {LAG_COLUMNS},
       60 * chrgr_cnt::DOUBLE AS cap_minutes, 0::DOUBLE AS floor_minutes
FROM (FROM hourly UNION ALL BY NAME FROM future) JOIN sizes USING ({SERIES_KEY_SQL})
"""

SERIES_STAGE_COUNTS = f"""
WITH {HOURS_TO_CUTOFF},
bounds AS (
    SELECT {SERIES_KEY_SQL}, min(std_date) AS first_day, max(std_date) AS last_day,
           count(std_date) AS usage_rows, count(DISTINCT std_date) AS observed_days
    FROM sizes LEFT JOIN counted USING ({SERIES_KEY_SQL}) GROUP BY ALL
)
SELECT *, 24 * observed_days AS observed_hours,
       coalesce(24 * (last_day - first_day + 1), 0) AS grid_hours,
       (SELECT count(*) FROM holiday_calendar
        WHERE year(ds) BETWEEN year(first_day) AND year(last_day)) AS holidays,
       coalesce(24 * (DATE '2025-12-31' - last_day), 0) AS horizon_hours
FROM bounds
"""

SERIES_GAP_RUNS = f"""
WITH {ALL_HOURS},
unreported AS (
    SELECT {SERIES_KEY_SQL}, ds::DATE AS std_date FROM grid EXCEPT SELECT {SERIES_KEY_SQL}, std_date FROM counted
),
runs AS (
    SELECT *, std_date - (row_number() OVER (PARTITION BY {SERIES_KEY_SQL} ORDER BY std_date))::INT AS run
    FROM unreported
)
SELECT {SERIES_KEY_SQL}, min(std_date) AS gap_start, max(std_date) AS gap_end, count(*)::INT AS gap_days
FROM runs GROUP BY {SERIES_KEY_SQL}, run
"""
