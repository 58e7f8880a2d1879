"""DuckDB reference SQL for the forecast request queries."""

from plugcast.queries.common_sql import (
    DATED_USAGE,
    HOUR_COLUMNS_SQL,
    LISTED_CHARGERS,
    SERIES_KEY_SQL,
)

_HISTORY_CTES = f"""{LISTED_CHARGERS}, {DATED_USAGE},
asked AS (
    SELECT *, CASE WHEN run_month BETWEEN 1 AND 12
                   THEN make_date(year(requested_ts), run_month, 1) - 1 END AS cutoff
    FROM forecast_requests
),
history AS (
    SELECT request_id, dated.*
    FROM asked JOIN listed USING ({SERIES_KEY_SQL}) JOIN dated USING (busi_id, sta_id, chrgr_id)
    WHERE run_month IS NULL OR crtr_ymd <= strftime(cutoff, '%Y%m%d')
)"""

USAGE_HISTORY_LOAD = f"""
WITH {_HISTORY_CTES}
SELECT request_id, busi_id || sta_id AS station_id, crtr_ymd AS std_date, dd_charg_hr, {HOUR_COLUMNS_SQL}
FROM history
"""

REQUEST_VALIDATION = f"""
WITH {_HISTORY_CTES},
judged AS (
    SELECT *, greatest(24 * (make_date(year(requested_ts), 12, 31) - last_day), 0) AS horizon,
           CASE WHEN run_month < 1 OR run_month > 12 THEN 'bad_month'
                WHEN n_trials < 1 THEN 'bad_trials'
                WHEN length(target_table) = 0 THEN 'bad_target'
                WHEN entry_no IS NULL THEN 'unknown_series'
                WHEN coalesce(chrgr_cnt, 0) < 1 THEN 'bad_count'
                WHEN last_day IS NULL THEN 'no_history'
                WHEN horizon = 0 THEN 'no_horizon' ELSE 'ok' END AS status
    FROM asked LEFT JOIN earliest USING ({SERIES_KEY_SQL})
    LEFT JOIN (SELECT request_id, max(std_date) AS last_day FROM history GROUP BY ALL) USING (request_id)
)
SELECT request_id, status, cutoff,
       CASE WHEN status IN ('ok', 'no_horizon') THEN last_day END AS last_day,
       CASE WHEN status IN ('ok', 'no_horizon') THEN horizon END AS horizon_hours
FROM judged
"""

REQUEST_RESUME_PLAN = """
WITH expected AS (
    SELECT request_id, busi_id, sta_id, chrgr_typ AS charg_typ, strftime(requested_ts, '%Y-%m-%d') AS reg_dt,
           unnest(range(make_timestamp(year(requested_ts), run_month, 1, 0, 0, 0),
                        make_timestamp(year(requested_ts) + 1, 1, 1, 0, 0, 0), INTERVAL 1 HOUR)) AS ds
    FROM forecast_requests
    WHERE run_month BETWEEN 1 AND 12 AND target_table = 'demand_forecast'
      AND coalesce(target_schema, 'mart') = 'mart'
),
copies AS (
    SELECT request_id, ds, count(charg_hr) AS n
    FROM (SELECT *, ds::DATE AS crtr_ymd, strftime(ds, '%H') AS crtr_hr FROM expected)
    LEFT JOIN published_forecasts USING (busi_id, sta_id, charg_typ, reg_dt, crtr_ymd, crtr_hr)
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN max(n) = 0 THEN 'missing' WHEN min(n) > 0 THEN 'complete' ELSE 'partial' END AS status,
       count(*) AS expected_hours, count(*) FILTER (n > 0) AS found_hours,
       sum(greatest(n - 1, 0))::BIGINT AS surplus_rows, min(ds) FILTER (n = 0) AS resume_from
FROM copies GROUP BY request_id
"""
