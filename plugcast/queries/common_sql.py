"""Shared SQL fragments for the DuckDB reference queries used in tests.

The reference queries compute the expected results as directly as possible, at hourly granularity,
and share no logic with the Spark code.
"""

from plugcast.schemas import HOUR_COLUMNS

SERIES_KEY_SQL = "busi_id, sta_id, chrgr_typ"
HOUR_COLUMNS_SQL = ", ".join(HOUR_COLUMNS)


def zero_fill_sql(name: str) -> str:
    """Return a SQL expression that replaces null and NaN with 0 in the given column."""
    return f"(CASE WHEN NOT isnan({name}) THEN {name} ELSE 0 END)"


TYPED_CHARGERS = """
typed AS (
    SELECT *, CASE WHEN chrgr_typ_cd IN ('02', '08') THEN 'S' ELSE 'F' END AS chrgr_typ FROM chargers
),
sizes AS (SELECT busi_id, sta_id, chrgr_typ, count(*) AS chrgr_cnt FROM typed GROUP BY ALL)"""

DATED_USAGE = f"""
dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(crtr_ymd, '[0-9]{{8}}') AND crtr_ymd >= '0001'
                THEN try_strptime(crtr_ymd, '%Y%m%d')::DATE END AS std_date,
           {" + ".join(map(zero_fill_sql, HOUR_COLUMNS))} AS row_minutes
    FROM charger_usage
)"""

LISTED_CHARGERS = rf"""
latest AS (
    SELECT * FROM station_inventory QUALIFY entry_no = max(entry_no) OVER (PARTITION BY {SERIES_KEY_SQL})
),
earliest AS (
    SELECT * FROM station_inventory QUALIFY entry_no = min(entry_no) OVER (PARTITION BY {SERIES_KEY_SQL})
),
pieces AS (
    SELECT {SERIES_KEY_SQL}, regexp_replace(unnest(ids), '^\s+|\s+$', '', 'g') AS chrgr_id,
           generate_subscripts(ids, 1) AS place
    FROM (SELECT *, string_split(chrgr_list, ',') AS ids FROM latest)
),
listed AS (SELECT DISTINCT {SERIES_KEY_SQL}, chrgr_id FROM pieces)"""

HOLIDAY_WINDOWS = """
windows AS (
    SELECT *,
           CASE WHEN isodow(ds) = 1 THEN -2 WHEN isodow(ds) >= 5 THEN -1 ELSE 0 END AS lower_window,
           CASE isodow(ds) WHEN 5 THEN 2 WHEN 6 THEN 1 ELSE 0 END AS upper_window
    FROM holiday_calendar
)"""

RUN_VALUES = """
run_values AS (
    SELECT busi_id, sta_id, charg_typ, reg_dt, crtr_ymd, crtr_hr, avg(charg_hr) AS charg_hr,
           CASE WHEN regexp_full_match(crtr_hr, '[01][0-9]|2[0-3]')
                THEN crtr_ymd + to_hours(crtr_hr::INT) END AS ds
    FROM published_forecasts
    GROUP BY busi_id, sta_id, charg_typ, reg_dt, crtr_ymd, crtr_hr
),
newest AS (
    SELECT *, count(*) OVER same_hour AS runs FROM run_values
    WINDOW same_hour AS (PARTITION BY busi_id, sta_id, charg_typ, crtr_ymd, crtr_hr)
    QUALIFY reg_dt = max(reg_dt) OVER same_hour
)"""

CALENDAR_COLUMNS = """(isodow(ds) - 1)::INT AS weekday, (isodow(ds) >= 6)::INT AS is_weekend,
       hour(ds)::INT AS "hour", month(ds)::INT AS "month" """

LAG_COLUMNS = f"""coalesce(lag(y, 24) OVER (PARTITION BY {SERIES_KEY_SQL} ORDER BY ds), 0) AS prev_day,
       coalesce(lag(y, 168) OVER (PARTITION BY {SERIES_KEY_SQL} ORDER BY ds), 0) AS prev_week"""


def build_series_hours_ctes(
    usage_filter: str = "true", members_table: str = "typed"
) -> str:
    """Build per-series CTEs for usage rows (``counted``), ``observed`` hours and gap-filled ``hourly`` demand."""
    return f"""{TYPED_CHARGERS}, {DATED_USAGE},
counted AS (
    SELECT * FROM dated
    JOIN (SELECT DISTINCT {SERIES_KEY_SQL}, chrgr_id FROM {members_table}) USING (busi_id, sta_id, chrgr_id)
    WHERE std_date IS NOT NULL AND ({usage_filter})
),
cells AS (
    SELECT {SERIES_KEY_SQL}, std_date, std_date + to_hours(unnest(range(24))) AS ds, unnest([{HOUR_COLUMNS_SQL}]) AS cell
    FROM counted
),
observed AS (SELECT {SERIES_KEY_SQL}, std_date, ds, sum({zero_fill_sql("cell")}) AS y FROM cells GROUP BY ALL),
spans AS (SELECT {SERIES_KEY_SQL}, min(ds) AS first_ds, max(ds) AS last_ds FROM observed GROUP BY ALL),
grid AS (SELECT {SERIES_KEY_SQL}, unnest(generate_series(first_ds, last_ds, INTERVAL 1 HOUR)) AS ds FROM spans),
hourly AS (
    SELECT {SERIES_KEY_SQL}, ds, coalesce(sum(y), 0) AS y
    FROM (FROM grid UNION ALL BY NAME FROM observed) GROUP BY ALL
)"""


ALL_HOURS = build_series_hours_ctes()

HOURS_TO_CUTOFF = f"""{build_series_hours_ctes("std_date <= DATE '2025-11-30'")},
future AS (
    SELECT {SERIES_KEY_SQL},
           unnest(range(last_ds + INTERVAL 1 HOUR, TIMESTAMP '2026-01-01', INTERVAL 1 HOUR)) AS ds
    FROM spans
)"""
