"""DuckDB reference SQL for the streaming jobs' output after all available input is processed."""

from plugcast.queries.common_sql import (
    ALL_HOURS,
    DATED_USAGE,
    RUN_VALUES,
    SERIES_KEY_SQL,
)
from plugcast.queries.usage_sql import HAS_IDS

STREAM_HOURLY_DEMAND = f"""
WITH {ALL_HOURS}
SELECT {SERIES_KEY_SQL}, ds, y, usage_rows FROM observed
JOIN (SELECT {SERIES_KEY_SQL}, std_date, count(*) AS usage_rows FROM counted GROUP BY ALL) USING ({SERIES_KEY_SQL}, std_date)
"""

STREAM_INVENTORY_UPSERT = f"""
SELECT {SERIES_KEY_SQL}, entry_no, chrgr_cnt, chrgr_list, count(*) OVER same_series AS entries
FROM station_inventory
WINDOW same_series AS (PARTITION BY {SERIES_KEY_SQL})
QUALIFY entry_no = max(entry_no) OVER same_series
"""

STREAM_REPORTING_SPELLS = f"""
WITH {DATED_USAGE},
reported AS (
    SELECT busi_id, sta_id, chrgr_id, std_date, count(*) AS n, sum(row_minutes) AS total,
           std_date - lag(std_date) OVER (PARTITION BY busi_id, sta_id, chrgr_id ORDER BY std_date) AS step
    FROM dated WHERE {HAS_IDS} AND std_date IS NOT NULL GROUP BY busi_id, sta_id, chrgr_id, std_date
),
numbered AS (
    SELECT *,
           count(*) FILTER (step > 3) OVER (PARTITION BY busi_id, sta_id, chrgr_id ORDER BY std_date) AS spell
    FROM reported
)
SELECT busi_id, sta_id, chrgr_id, min(std_date) AS first_day, max(std_date) AS last_day,
       sum(n)::BIGINT AS usage_rows, sum(total) AS minutes, max(std_date) >= DATE '2025-12-07' AS is_open
FROM numbered GROUP BY busi_id, sta_id, chrgr_id, spell
"""

STREAM_WEEKLY_DEMAND = f"""
WITH {DATED_USAGE},
spread AS (
    SELECT *, std_date - unnest(range(7))::INT AS window_start FROM (SELECT DISTINCT * FROM dated)
    WHERE busi_id IS NOT NULL AND sta_id IS NOT NULL AND std_date IS NOT NULL
)
SELECT busi_id, sta_id, window_start, count(*) AS usage_rows, sum(row_minutes) AS minutes
FROM spread GROUP BY ALL
"""

STREAM_FORECAST_ERROR = f"""
WITH {ALL_HOURS}, {RUN_VALUES}
SELECT {SERIES_KEY_SQL}, std_date, count(*) AS n_hours, sum(y) AS actual_minutes,
       sum(charg_hr) AS forecast_minutes, avg(abs(charg_hr - y)) AS mae,
       abs(sum(charg_hr) - sum(y)) > greatest(60, sum(y) / 2) AS alert
FROM observed JOIN (SELECT *, charg_typ AS chrgr_typ FROM newest) USING ({SERIES_KEY_SQL}, ds)
GROUP BY {SERIES_KEY_SQL}, std_date
"""
