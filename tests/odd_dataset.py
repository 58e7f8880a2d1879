"""A small edge-case dataset covering every data quality issue the table schemas allow.

All data is synthetic, including the malformed JSON.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from plugcast import schemas
from tests.support import NAN, make_arrow_table, make_usage_row

LAST_DAY = date(2025, 12, 9)

INVALID_DAYS = [
    None,
    "",
    "20250230",
    "00000101",
    "2025-10-26",
    "2025-12-26",
    "20251130 ",
    "20251101\n",
    "２０２５１１０１",
]

CHARGERS = [
    ("B1", "S1", "01", "02"),
    ("B1", "S1", "01", "02"),
    ("B1", "S1", "02", "08"),
    ("B1", "S1", "02", "04"),
    ("B1", "S1", "10", "2"),
    ("B1", "S1", "3", None),
    ("B1", "S1", None, "02"),
    ("B", "1S1", "01", "02"),
    ("b1", "S1", "01", "02"),
    ("B1", "S1 ", "01", "01"),
    ("B1", "flat", "01", "02"),
    ("B1", "idle", "01", "02"),
    ("B1", "once", "가1", "01"),
    ("B1", "once", "😀", "01"),
    ("B1", "once", "Ｂ2", "01"),
    ("B1", "late", "01", "02"),
    ("B1", "unused", "", "01"),
    ("B1", "nameless", None, "02"),
    ("B2", "old", "01", "02"),
    (None, "S1", "01", "02"),
    (None, None, None, None),
]

INVENTORY = [
    (1, "B1", "S1", "S", 1, "01"),
    (9, "B1", "S1", "S", 2, " 02,\t01 ,01,77,"),
    (2, "B1", "S1", "F", 0, "02,10"),
    (3, "B1", "S1", "F", 3, "02,10,3"),
    (4, "B1", "flat", "S", 1, "01"),
    (5, "B1", "idle", "S", 1, "01"),
    (6, "B1", "idle", "S", None, None),
    (7, "B1", "once", "F", 3, "가1,Ｂ2,😀"),
    (8, "B1", "unused", "F", 1, ""),
    (11, "B2", "old", None, 1, "01"),
    (12, "B2", "old", "slow", 1, "01"),
    (13, None, "S1", "S", 1, "01"),
    (14, None, "S1", "S", -1, "01,02"),
    (15, "B9", "gone", "F", None, "01"),
    (16, "B1", "late", "S", 1, "01"),
]

CALENDAR = [
    (date(2023, 12, 31), "Year's End"),
    (date(2024, 11, 15), "Ember Day"),
    (date(2025, 11, 7), "Lantern Day"),
    (date(2025, 11, 14), "Ember Day"),
    (date(2025, 11, 15), "잔치; Bell Day"),
    (date(2025, 11, 17), "Day: Three"),
    (date(2025, 12, 5), "Ember Day"),
    (date(2026, 1, 1), "First Light"),
]

_RECORD = {
    "chrgr_list": " 01,가",
    "sta_id": "007",
    "note": [1, {"a": None}],
    "chrgr_cnt": 2,
    "busi_id": None,
}
FILE_BODIES = [
    json.dumps([_RECORD, _RECORD, {}]),
    json.dumps(
        [{"BUSI_ID": "B1", "chrgr_typ": "S"}, _RECORD], indent=4, ensure_ascii=False
    )
    + "\n",
    " [ ] ",
    json.dumps([_RECORD, _RECORD])[:-20],
    json.dumps([_RECORD])[:-1],
    json.dumps(_RECORD),
    json.dumps([_RECORD]) + "]",
    json.dumps([_RECORD]) + " trailing",
    json.dumps([_RECORD]) + "," + json.dumps([_RECORD]),
    json.dumps([_RECORD]) * 2,
    json.dumps([[_RECORD]]),
    json.dumps([_RECORD, None]),
    json.dumps([_RECORD, 7]),
    json.dumps([_RECORD, ""]),
    json.dumps([[], _RECORD]),
    "[{'busi_id': 'B1'}]",
    "null",
    "7",
    " ",
    "",
    None,
]


def _generate_usage_history(
    rng: random.Random, charger: tuple, n_days: int, end_date: date = LAST_DAY
) -> list[tuple]:
    rows = []
    for day in (end_date - timedelta(days=offset) for offset in range(n_days)):
        if 0 < (end_date - day).days < n_days - 1 and rng.random() < 0.15:
            continue
        clean_minutes = [
            rng.choice([60, 60, 60, 42.5]) if hour >= 17 else rng.randrange(12)
            for hour in range(24)
        ]
        dirty_minutes = [
            rng.choice([None, NAN, -5, 90]) if rng.random() < 0.04 else value
            for value in clean_minutes
        ]
        load_delay = timedelta(days=rng.choice([1, 1, 1, 1, 2, 45]))
        loaded_at = (
            None if rng.random() < 0.05 else datetime.combine(day + load_delay, time(3))
        )
        row = make_usage_row(
            day,
            dirty_minutes,
            charger,
            rng.choice([float(sum(clean_minutes)), None, NAN]),
            loaded_at,
        )
        rows += [row] * rng.choice([1] * 19 + [2])
    return rows


def usage_rows() -> list[tuple]:
    rng = random.Random(7)
    noon = datetime(2025, 12, 5, 12)
    return [
        *_generate_usage_history(rng, ("B1", "S1", "01"), 440),
        *_generate_usage_history(rng, ("B1", "S1", "02"), 50),
        *_generate_usage_history(rng, ("B", "1S1", "01"), 45),
        *_generate_usage_history(rng, ("b1", "S1", "01"), 13),
        *_generate_usage_history(rng, ("B1", "S1 ", "01"), 5, date(2025, 5, 20)),
        *_generate_usage_history(rng, ("B1", "S1 ", "01"), 5, date(2025, 6, 20)),
        *_generate_usage_history(rng, ("B1", "late", "01"), 4),
        *_generate_usage_history(rng, ("B2", "old", "01"), 9, date(2024, 1, 3)),
        *_generate_usage_history(rng, ("B7", "unlisted", "01"), 3),
        *(
            make_usage_row(date(2025, 11, day), [60] * 24, ("B1", "flat", "01"))
            for day in range(10, 21)
        ),
        *(
            make_usage_row(date(2025, 11, day), None, ("B1", "idle", "01"))
            for day in (1, 4, 8)
        ),
        make_usage_row("20240229", {7: 30, 8: NAN}, ("B1", "once", "가1"), 30.0),
        make_usage_row("20231201", {0: 1}, ("B2", "old", "01"), 1.0, noon),
        make_usage_row("20251201", {0: 1}, total=1.0, loaded=noon),
        make_usage_row("20251201", {0: NAN}, total=1.0, loaded=noon),
        make_usage_row("20251201", {0: NAN}, total=1.0, loaded=noon),
        make_usage_row("20251201", {1: 2}, total=1.0, loaded=noon),
        *(make_usage_row(day, {9: 10}, total=10.0) for day in INVALID_DAYS),
        make_usage_row("20251101", {9: 10}, (None, "S1", "01")),
        make_usage_row("20251101", {9: 10}, ("B1", "S1", None)),
        make_usage_row("20251101", {9: 10}, ("B1", "S1", "")),
        make_usage_row(None, None, (None, None, None)),
    ]


def _run(
    series_key: tuple,
    run_date: str,
    start_date: date,
    hours: range,
    base_minutes: float,
) -> list[tuple]:
    return [
        (
            start_date + timedelta(days=hour // 24),
            f"{hour % 24:02d}",
            *series_key,
            base_minutes + hour % 7,
            run_date,
        )
        for hour in hours
    ]


def make_published_rows() -> list[tuple]:
    slow_series = ("B1", "S1", "S")
    november = date(2025, 11, 1)
    december = date(2025, 12, 1)
    return [
        *_run(slow_series, "2025-11-02", november, range(61 * 24), 20.0),
        *_run(slow_series, "2025-12-01", december, range(744), 238.5),
        *_run(slow_series, "2025-12-01", december, range(30), 10.0),
        *_run(slow_series, "2025-12-02", december, range(48), 5.0),
        *_run(slow_series, "2025-12-03", december, range(72, 100), 5.0),
        *_run(slow_series, "2025-12-04", december, range(31), 1.0),
        *_run(slow_series, "2025-12-04", december, range(32, 90), 1.0),
        *_run(("B", "1S1", "S"), "2025-12-01", december, range(12, 60), 30.0),
        *_run(
            ("B1", "flat", "S"), "2025-11-02", november, range(9 * 24, 12 * 24), 57.0
        ),
        *_run(("B1", "S1", "slow"), "2025-12-01", december, range(24), 99.0),
        (date(2025, 11, 29), "7", *slow_series, 3.0, "2025-12-04"),
        (december, "24", *slow_series, 3.0, "2025-12-04"),
    ]


def make_request_rows() -> list[tuple]:
    def make_request(
        series_key=("B1", "S1", "S"),
        month=12,
        target=(None, "demand_forecast"),
        trials=2,
        day="2025-12-01",
    ):
        return (
            *series_key,
            month,
            target[1],
            target[0],
            trials,
            None,
            datetime.fromisoformat(f"{day} 23:30"),
        )

    requests = [
        *(make_request(day=f"2025-12-0{day}") for day in (1, 1, 2, 3, 4, 5)),
        make_request(month=11, day="2025-11-02", trials=5),
        make_request(month=12, day="2025-11-02"),
        make_request(month=11, day="2025-12-01"),
        *(make_request(month=month) for month in (None, 0, 1, 13)),
        make_request(month=None, day="2024-12-30"),
        make_request(trials=0),
        make_request(target=("mart", "")),
        make_request(target=("../sandbox", "Demand/예측")),
        make_request(("B1", "S1", "F")),
        make_request(("B1", "S1", "s")),
        make_request(("", "", "")),
        make_request(("B1", "idle", "S")),
        make_request(("B1", "late", "S")),
        make_request(("B1", "flat", "S"), trials=None),
        make_request(("B1", "once", "F"), month=3, day="2024-03-04"),
        make_request(
            ("B2", "old", "slow"), target=("sandbox", "demand_forecast"), trials=70
        ),
    ]
    return [(request_id, *fields) for request_id, fields in enumerate(requests)]


CORRECTIONS = [
    (1, "B1", "S1", "01", "20251201", 5.0, "first"),
    (4, "B1", "S1", "01", "20251201", None, "withdrawn"),
    (2, "B1", "S1", "01", "20250230", NAN, None),
    (3, "B1", "once", "가1", "20240229", 7.5, ""),
    (5, None, "S1", "01", "20251101", 9.0, "null key"),
    (6, "B1", "S1", "99", "20251101", 9.0, "no match"),
]

# ID columns that must stay unique when edge-case rows are unioned with the sample data.
UNIQUE_ID_COLUMNS = ["correction_id", "entry_no", "file_id", "request_id"]


def build_edge_case_tables(spark: SparkSession) -> dict[str, pa.Table]:
    tables = {
        "chargers": (CHARGERS, schemas.CHARGERS_SCHEMA),
        "charger_usage": (usage_rows(), schemas.USAGE_SCHEMA),
        "usage_corrections": (CORRECTIONS, schemas.CORRECTIONS_SCHEMA),
        "station_inventory": (INVENTORY, schemas.INVENTORY_ENTRIES_SCHEMA),
        "inventory_files": (
            list(enumerate(FILE_BODIES)),
            schemas.INVENTORY_FILES_SCHEMA,
        ),
        "holiday_calendar": (CALENDAR, schemas.CALENDAR_SCHEMA),
        "forecast_requests": (make_request_rows(), schemas.REQUESTS_SCHEMA),
        "published_forecasts": (make_published_rows(), schemas.RESULTS_SCHEMA),
    }
    return {
        name: make_arrow_table(spark, rows, schema)
        for name, (rows, schema) in tables.items()
    }


def union_with_sample(
    tables: dict[str, pa.Table], sample_dir: Path
) -> dict[str, pa.Table]:
    """Append each table's rows to those of the sample table with the same name."""
    combined = {}
    for name, edge_cases in tables.items():
        sample = pq.read_table(sample_dir / f"{name}.parquet").cast(edge_cases.schema)
        key = edge_cases.column_names[0]
        if key in UNIQUE_ID_COLUMNS:
            edge_cases = edge_cases.set_column(
                0, key, pc.add(edge_cases[key], pc.max(sample[key]).as_py() + 1)
            )
        elif name == "holiday_calendar":
            edge_cases = edge_cases.join(sample, key, join_type="left anti")
        combined[name] = pa.concat_tables([sample, edge_cases])
    return combined


def write_dataset(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
