"""DuckDB reference SQL for the usage queries."""

from plugcast.queries.common_sql import DATED_USAGE, HOUR_COLUMNS_SQL
from plugcast.schemas import MEASURE_COLUMNS

HAS_IDS = "busi_id IS NOT NULL AND sta_id IS NOT NULL AND chrgr_id IS NOT NULL"

USAGE_INGEST = f"""
WITH {DATED_USAGE},
judged AS (
    SELECT *, CASE WHEN NOT ({HAS_IDS}) THEN 'missing_id'
                   WHEN std_date IS NULL THEN 'bad_day' ELSE 'accepted' END AS outcome
    FROM dated
)
SELECT outcome, CASE outcome WHEN 'accepted' THEN left(crtr_ymd, 6) ELSE 'none' END AS usage_month,
       count(*) AS row_count, sum(row_minutes) AS minutes
FROM judged GROUP BY ALL
"""

USAGE_KEYED_UPDATE = """
WITH winners AS (
    SELECT * FROM usage_corrections
    QUALIFY correction_id = max(correction_id) OVER (PARTITION BY busi_id, sta_id, chrgr_id, crtr_ymd)
)
SELECT busi_id, sta_id, chrgr_id, crtr_ymd, loaded_ts,
       CASE WHEN correction_id IS NULL THEN u.dd_charg_hr ELSE w.dd_charg_hr END AS dd_charg_hr,
       correction_id
FROM charger_usage u LEFT JOIN winners w USING (busi_id, sta_id, chrgr_id, crtr_ymd)
"""

USAGE_QUALITY_AUDIT = f"""
WITH {DATED_USAGE}, cells AS (SELECT *, [x FOR x IN [{HOUR_COLUMNS_SQL}] IF NOT isnan(x)] AS present FROM dated)
SELECT busi_id, CASE WHEN std_date IS NULL THEN 'none' ELSE left(crtr_ymd, 6) END AS usage_month,
       count(*) AS row_count,
       count(*) - count(DISTINCT [sta_id, chrgr_id, crtr_ymd]) AS surplus_rows,
       sum(24 - len(present))::BIGINT AS missing_hours,
       sum(len([x FOR x IN present IF x NOT BETWEEN 0 AND 60]))::BIGINT AS impossible_hours,
       count(*) FILTER (NOT isnan(dd_charg_hr) AND abs(dd_charg_hr - row_minutes) > 0.001) AS wrong_totals,
       count(*) FILTER (loaded_ts::DATE - std_date >= 2) AS late_rows
FROM cells GROUP BY ALL
"""

USAGE_LATEST_REPORT = f"""
WITH {DATED_USAGE}
SELECT busi_id, sta_id, chrgr_id, crtr_ymd, count(*) OVER same_day AS reports, loaded_ts,
       dd_charg_hr, {HOUR_COLUMNS_SQL}
FROM dated WHERE {HAS_IDS} AND std_date IS NOT NULL
WINDOW same_day AS (PARTITION BY busi_id, sta_id, chrgr_id, crtr_ymd)
QUALIFY row_number() OVER (
    same_day ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ["loaded_ts", *MEASURE_COLUMNS])}
) = 1
"""

CHARGER_RECONCILIATION = f"""
WITH {DATED_USAGE},
seen AS (
    SELECT busi_id, sta_id, chrgr_id, std_date, row_minutes FROM dated WHERE std_date IS NOT NULL
    UNION ALL
    SELECT busi_id, sta_id, chrgr_id, NULL, 0 FROM chargers
),
counts AS (
    SELECT busi_id, sta_id, chrgr_id, count(*) - count(std_date) AS master_rows,
           count(std_date) AS usage_rows, max(std_date) AS last_day, sum(row_minutes) AS minutes
    FROM seen WHERE {HAS_IDS} GROUP BY ALL
)
SELECT busi_id, sta_id, chrgr_id,
       CASE WHEN master_rows = 0 THEN 'unlisted' WHEN usage_rows = 0 THEN 'never_used'
            WHEN last_day < DATE '2025-12-03' THEN 'silent' ELSE 'active' END AS status,
       master_rows, usage_rows, last_day, minutes
FROM counts
"""
