"""Key columns and explicit schemas for the charging tables.

IDs are strings and are compared exactly. All measures are minutes, despite ``_hr`` in their names.
A *series* is the forecasting grain: one station and one charger type.
"""

STATION = ["busi_id", "sta_id"]
CHARGER_KEY = [*STATION, "chrgr_id"]
CHARGER_DAY_KEY = [*CHARGER_KEY, "crtr_ymd"]
SERIES_KEY = [*STATION, "chrgr_typ"]
SERIES_DAY_KEY = [*SERIES_KEY, "std_date"]

# Database schema for the result table when the request does not specify one.
DEFAULT_SCHEMA = "mart"

# The result table names the charger type column differently from every other table.
RESULT_SERIES_KEY = [*STATION, "charg_typ"]
RESULT_RUN_KEY = [*RESULT_SERIES_KEY, "reg_dt"]
RESULT_HOUR_KEY = [*RESULT_SERIES_KEY, "crtr_ymd", "crtr_hr"]
RESULT_COLUMNS = ["crtr_ymd", "crtr_hr", *RESULT_SERIES_KEY, "charg_hr", "reg_dt"]

HOUR_COLUMNS = [f"h{hour:02d}" for hour in range(24)]
MEASURE_COLUMNS = ["dd_charg_hr", *HOUR_COLUMNS]

SERIES_FIELDS = "busi_id string, sta_id string, chrgr_typ string"
CHARGER_FIELDS = "busi_id string, sta_id string, chrgr_id string"
MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURE_COLUMNS)

CHARGERS_SCHEMA = f"{CHARGER_FIELDS}, chrgr_typ_cd string"
USAGE_SCHEMA = (
    f"{CHARGER_FIELDS}, crtr_ymd string, {MEASURE_FIELDS}, loaded_ts timestamp_ntz"
)
QUARANTINED_USAGE_SCHEMA = f"{USAGE_SCHEMA}, reason string"
CORRECTIONS_SCHEMA = f"correction_id bigint, {CHARGER_FIELDS}, crtr_ymd string, dd_charg_hr double, remark string"
INVENTORY_RECORDS_SCHEMA = f"{SERIES_FIELDS}, chrgr_cnt bigint, chrgr_list string"
INVENTORY_ENTRIES_SCHEMA = f"entry_no bigint, {INVENTORY_RECORDS_SCHEMA}"
INVENTORY_FILES_SCHEMA = "file_id bigint, body string"
CALENDAR_SCHEMA = "ds date, holiday string"
REQUESTS_SCHEMA = (
    f"request_id bigint, {SERIES_FIELDS}, run_month int, target_table string, "
    "target_schema string, n_trials int, n_jobs int, requested_ts timestamp_ntz"
)
RESULTS_SCHEMA = (
    "crtr_ymd date, crtr_hr string, busi_id string, sta_id string, charg_typ string, "
    "charg_hr double, reg_dt string"
)
