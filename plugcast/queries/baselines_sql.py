"""DuckDB SQL equivalents of the baseline queries."""

from plugcast.queries.common_sql import ALL_HOURS, HOURS_TO_CUTOFF, SERIES_KEY_SQL
from plugcast.queries.features_sql import HOURLY_FEATURES

LAG_BASELINE_REPORT = f"""
WITH predictions AS (
    SELECT *, unnest(['prev_day', 'prev_week']) AS predictor, unnest([prev_day, prev_week]) - y AS miss
    FROM ({HOURLY_FEATURES})
),
scores AS (
    SELECT {SERIES_KEY_SQL}, predictor, count(*) AS n_hours, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
           CASE WHEN max(y) > min(y) THEN 1 - avg(miss * miss) / var_pop(y) END AS r2
    FROM predictions GROUP BY {SERIES_KEY_SQL}, predictor
)
SELECT *, row_number() OVER (PARTITION BY {SERIES_KEY_SQL} ORDER BY rmse, predictor) = 1 AS is_best FROM scores
"""

LAG_REGRESSION = f"""
WITH features AS ({HOURLY_FEATURES}),
correlations AS (
    SELECT {SERIES_KEY_SQL}, corr(prev_day, y) AS dy, corr(prev_week, y) AS wy, corr(prev_day, prev_week) AS dw,
           stddev_pop(y) / stddev_pop(prev_day) AS day_unit,
           stddev_pop(y) / stddev_pop(prev_week) AS week_unit
    FROM features GROUP BY {SERIES_KEY_SQL}
    HAVING max(y) > min(y) AND max(prev_day) > min(prev_day) AND max(prev_week) > min(prev_week)
),
weights AS (
    SELECT {SERIES_KEY_SQL}, day_unit * (dy - wy * dw) / (1 - dw * dw) AS day_weight,
           week_unit * (wy - dy * dw) / (1 - dw * dw) AS week_weight
    FROM correlations WHERE dw * dw <= 0.999999
),
remainders AS (
    SELECT *, y - day_weight * prev_day - week_weight * prev_week AS rest
    FROM features LEFT JOIN weights USING ({SERIES_KEY_SQL})
)
SELECT {SERIES_KEY_SQL}, count(*) AS n_hours, avg(rest) AS intercept, day_weight, week_weight,
       stddev_pop(rest) AS rmse
FROM remainders GROUP BY ALL
"""

NAIVE_BACKTEST_BY_HORIZON = f"""
WITH {ALL_HOURS},
long_series AS (
    SELECT {SERIES_KEY_SQL}, first_ds + to_hours(8760) AS first_cutoff, last_ds - to_hours(1440) AS last_cutoff
    FROM spans WHERE first_cutoff <= last_cutoff
),
repeated AS (
    SELECT {SERIES_KEY_SQL}, first_cutoff, last_cutoff, weeks_back, ds + to_hours(168 * weeks_back) AS ds, y AS guess
    FROM (SELECT *, unnest(range(1, 10)) AS weeks_back FROM hourly JOIN long_series USING ({SERIES_KEY_SQL}))
),
points AS (
    SELECT {SERIES_KEY_SQL}, y - guess AS miss,
           unnest(generate_series(
               greatest(168 * weeks_back - 167, date_diff('hour', last_cutoff, ds)),
               least(168 * weeks_back, 1440, date_diff('hour', first_cutoff, ds)))) AS hours_ahead
    FROM repeated JOIN hourly USING ({SERIES_KEY_SQL}, ds)
)
SELECT {SERIES_KEY_SQL}, ((hours_ahead + 23) // 24)::INT AS horizon_day, count(*) AS n_points,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM points GROUP BY ALL
"""

BASELINE_FORECAST_PUBLISH = f"""
WITH {HOURS_TO_CUTOFF},
recent AS (
    SELECT {SERIES_KEY_SQL}, isodow(ds) AS weekday, hour(ds) AS hour_of_day,
           list_avg(list(y ORDER BY ds DESC)[1:4]) AS same_weekday
    FROM hourly GROUP BY {SERIES_KEY_SQL}, weekday, hour_of_day
),
overall AS (SELECT {SERIES_KEY_SQL}, hour(ds) AS hour_of_day, avg(y) AS any_day FROM hourly GROUP BY ALL)
SELECT ds::DATE AS crtr_ymd, strftime(ds, '%H') AS crtr_hr, busi_id, sta_id, chrgr_typ AS charg_typ,
       round(greatest(coalesce(same_weekday, any_day), 0), 4) AS charg_hr, '2025-12-10' AS reg_dt
FROM (SELECT *, isodow(ds) AS weekday, hour(ds) AS hour_of_day FROM future)
JOIN overall USING ({SERIES_KEY_SQL}, hour_of_day)
LEFT JOIN recent USING ({SERIES_KEY_SQL}, weekday, hour_of_day)
"""

COLD_START_FORECAST = f"""
WITH {HOURS_TO_CUTOFF},
peers AS (
    SELECT chrgr_typ, strftime(ds, '%w %H') AS slot, count(*) AS n, avg(y / chrgr_cnt) AS per_charger
    FROM hourly JOIN sizes USING ({SERIES_KEY_SQL}) GROUP BY ALL
),
wanted AS (
    SELECT *, unnest(range(TIMESTAMP '2025-12-01', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR)) AS ds
    FROM sizes ANTI JOIN spans USING ({SERIES_KEY_SQL}) WHERE busi_id IS NOT NULL AND sta_id IS NOT NULL
)
SELECT {SERIES_KEY_SQL}, ds, chrgr_cnt, coalesce(n, 0) AS peer_hours,
       greatest(coalesce(chrgr_cnt * per_charger, 0), 0) AS yhat
FROM (SELECT *, strftime(ds, '%w %H') AS slot FROM wanted) LEFT JOIN peers USING (chrgr_typ, slot)
"""
