"""Date and time expressions. Timestamps are timezone-naive, so a day has 24 hours in any session."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plugcast.functions.hours import DAY_HOURS

DAY_FORMAT = "yyyyMMdd"
MONTH_FORMAT = "yyyyMM"
RUN_DATE_FORMAT = "yyyy-MM-dd"

MONDAY, FRIDAY, SATURDAY, SUNDAY = 0, 4, 5, 6

_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_VALID_DATE_PATTERNS = [
    "[0-9]{4}(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])",  # the 1st to 28th of any month
    "[0-9]{4}(?:0[13-9]|1[0-2])(?:29|30)",  # the 29th and 30th, except in February
    "[0-9]{4}(?:0[13578]|1[02])31",  # the 31st of 31-day months
    f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)0229",  # leap days
]


def is_valid_day(col_name: str) -> Column:
    """Return whether a string is a valid ``yyyyMMdd`` date (exactly eight ASCII digits, year 0001 or later).

    This check runs on every usage row, and a regex match is much cheaper than attempting a parse.
    """
    return F.col(col_name).rlike(rf"\A(?!0000)(?:{'|'.join(_VALID_DATE_PATTERNS)})\z")


def to_day(col_name: str) -> Column:
    """Convert a string already validated by ``is_valid_day`` to a date."""
    iso_date_sql = f"concat_ws('-', substr({col_name}, 1, 4), substr({col_name}, 5, 2), substr({col_name}, 7, 2))"
    return F.expr(f"try_cast({iso_date_sql} AS date)")


def parse_day(col_name: str) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null if it fails ``is_valid_day``."""
    return F.when(is_valid_day(col_name), to_day(col_name))


def to_year_month(col_name: str) -> Column:
    """Extract ``yyyyMM`` from a string already validated by ``is_valid_day``."""
    return F.substring(col_name, 1, len(MONTH_FORMAT))


def parse_hour(col_name: str) -> Column:
    """Parse a two-digit hour from ``00`` to ``23``, returning null for any other value."""
    hour_str = F.col(col_name)
    return F.when(hour_str.rlike(r"\A([01][0-9]|2[0-3])\z"), hour_str.try_cast("int"))


def hour_start(day: Column | str = "std_date", hour: Column | str = "hour") -> Column:
    """Return the timestamp ``hour`` hours after the start of ``day``."""
    midnight = (F.col(day) if isinstance(day, str) else day).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", hour, midnight)


def is_weekend(day: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(day) >= SATURDAY).cast("int")


def calendar_features(day: str = "std_date") -> dict[str, Column]:
    """Return the ``weekday`` (Monday is 0), ``is_weekend`` and ``month`` features for a date column."""
    return {
        "weekday": F.weekday(day),
        "is_weekend": is_weekend(day),
        "month": F.month(day),
    }


def month_start(run_date: Column | str, month: Column) -> Column:
    """Return the first day of ``month`` in the year of ``run_date``; null unless the month is 1 to 12."""
    return F.make_date(F.year(run_date), F.when(month.between(1, 12), month), F.lit(1))


def history_cutoff(run_date: Column | str, month: Column) -> Column:
    """Return the inclusive history cutoff for a run: the day before ``month`` starts."""
    return F.date_sub(month_start(run_date, month), 1)


def year_end(run_date: Column | str) -> Column:
    """Return 31 December of the year of ``run_date``, the end of every forecast horizon."""
    return F.make_date(F.year(run_date), F.lit(12), F.lit(31))


def hours_spanned(first_day: Column | str, last_day: Column | str) -> Column:
    """Count the hours in an inclusive date range; 0 if the range is empty or either bound is null."""
    return (
        F.greatest(F.datediff(last_day, first_day) + 1, F.lit(0)).cast("long")
        * DAY_HOURS
    )


def hours_after(last_day: Column | str, horizon_end: Column | str) -> Column:
    """Return the horizon length in hours, from ``last_day`` (exclusive) to ``horizon_end`` (inclusive)."""
    return hours_spanned(F.date_add(last_day, 1), horizon_end)


def ascending_sequence(start: Column | int, stop: Column) -> Column:
    """Return the integers from ``start`` to ``stop`` inclusive; null where ``sequence`` would descend."""
    return F.when(stop >= start, F.sequence(F.lit(start), stop))
