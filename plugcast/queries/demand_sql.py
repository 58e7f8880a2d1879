"""DuckDB reference SQL for the demand reports."""

from plugcast.queries.common_sql import ALL_HOURS, SERIES_KEY_SQL

MONTHLY_UTILISATION = f"""
WITH {ALL_HOURS},
monthly AS (
    SELECT {SERIES_KEY_SQL}, date_trunc('month', ds)::DATE AS month_start, count(*) AS n_hours,
           sum(y) AS minutes, count(*) FILTER (y = 0) AS idle_hours
    FROM hourly GROUP BY ALL
),
year_before AS (
    SELECT {SERIES_KEY_SQL}, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, minutes / n_hours AS old_mean
    FROM monthly
)
SELECT monthly.*, minutes / (n_hours * 60 * chrgr_cnt) AS utilisation,
       minutes / n_hours / nullif(old_mean, 0) AS year_ratio
FROM monthly JOIN sizes USING ({SERIES_KEY_SQL}) LEFT JOIN year_before USING ({SERIES_KEY_SQL}, month_start)
"""

WEEKLY_LOAD_PROFILE = f"""
WITH {ALL_HOURS}
SELECT {SERIES_KEY_SQL}, (isodow(ds) - 1)::INT AS weekday, hour(ds)::INT AS "hour", count(*) AS n_hours,
       avg(y) AS mean_y, quantile_cont(y, 0.5) AS median_y, quantile_cont(y, 0.9) AS p90_y,
       max(y) AS max_y
FROM hourly GROUP BY ALL
"""

PEAK_HOURS = f"""
WITH {ALL_HOURS}
SELECT {SERIES_KEY_SQL}, year(ds)::INT AS usage_year,
       (row_number() OVER (PARTITION BY {SERIES_KEY_SQL}, year(ds) ORDER BY y DESC, ds))::INT AS peak_rank,
       ds, y, y / (60 * chrgr_cnt) AS utilisation
FROM hourly JOIN sizes USING ({SERIES_KEY_SQL}) WHERE y > 0 QUALIFY peak_rank <= 10
"""

SATURATION_EPISODES = f"""
WITH {ALL_HOURS},
marked AS (
    SELECT *, y >= 54 * chrgr_cnt AS saturated,
           count(*) FILTER (y < 54 * chrgr_cnt) OVER (PARTITION BY {SERIES_KEY_SQL} ORDER BY ds) AS quiet_hours
    FROM hourly JOIN sizes USING ({SERIES_KEY_SQL})
)
SELECT {SERIES_KEY_SQL}, min(ds) AS start_ds, max(ds) AS end_ds, count(*) AS n_hours, sum(y) AS minutes,
       max(y) AS peak_y
FROM marked WHERE saturated GROUP BY {SERIES_KEY_SQL}, quiet_hours HAVING count(*) >= 3
"""

NETWORK_DEMAND_ROLLUP = f"""
WITH {ALL_HOURS},
peaked AS (SELECT *, max(y) OVER (PARTITION BY {SERIES_KEY_SQL}, std_date) AS own_peak FROM observed),
totals AS (
    SELECT ['operator_type', 'operator', 'type', 'network'][grouping(busi_id, chrgr_typ) + 1] AS level,
           busi_id, chrgr_typ, std_date, ds, count(*) AS n_series, sum(y) AS y, sum(own_peak) AS peaks
    FROM peaked GROUP BY std_date, ds, CUBE (busi_id, chrgr_typ)
)
SELECT level, busi_id, chrgr_typ, std_date, n_series, sum(y) AS minutes, max(y) AS peak_minutes,
       hour(first(ds ORDER BY y DESC, ds))::INT AS peak_hour, max(peaks) AS sum_of_peaks
FROM totals GROUP BY ALL
"""

HOLIDAY_LIFT = f"""
WITH {ALL_HOURS},
totals AS (SELECT {SERIES_KEY_SQL}, std_date, sum(y) AS total FROM observed GROUP BY ALL),
compared AS (
    SELECT {SERIES_KEY_SQL}, ds, holiday, own.total, avg(near.total) AS usual
    FROM totals own JOIN totals near USING ({SERIES_KEY_SQL}) JOIN holiday_calendar ON ds = own.std_date
    WHERE abs(near.std_date - ds) IN (7, 14) AND near.std_date NOT IN (SELECT ds FROM holiday_calendar)
    GROUP BY ALL
)
SELECT ds, chrgr_typ, holiday, count(*) AS n_series, sum(total) AS holiday_minutes,
       sum(usual) AS usual_minutes, sum(total) / nullif(sum(usual), 0) AS lift
FROM compared GROUP BY ALL
"""

LAG_AUTOCORRELATION = f"""
WITH {ALL_HOURS},
shifted AS (
    SELECT {SERIES_KEY_SQL}, lag_hours, ds + to_hours(lag_hours) AS ds, y AS earlier
    FROM (SELECT *, unnest(range(1, 169))::INT AS lag_hours FROM hourly)
),
pairs AS (
    SELECT {SERIES_KEY_SQL}, lag_hours, y, CASE WHEN y IS NOT NULL THEN earlier END AS earlier
    FROM shifted LEFT JOIN hourly USING ({SERIES_KEY_SQL}, ds)
)
SELECT {SERIES_KEY_SQL}, lag_hours, count(y) AS n_pairs,
       CASE WHEN max(y) > min(y) AND max(earlier) > min(earlier) THEN corr(y, earlier) END AS correlation
FROM pairs GROUP BY {SERIES_KEY_SQL}, lag_hours
"""
