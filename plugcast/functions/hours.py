"""Column expressions for the 24 hourly values of a daily row.

Demand stays at daily grain, with the hourly values in an array, through every join, sort and window.
It is exploded to hourly grain only at the end, which cuts the number of shuffled rows by a factor of 24.

Most helpers expand a SQL template once per hour. In a template, ``{hour}`` is the hour index
(``7``) and ``{column}`` is the raw usage column (``h07``). Unrolling the hours keeps the expressions
eligible for code generation, which ``transform`` and ``aggregate`` do not support.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plugcast.schemas import HOUR_COLUMNS

DAY_HOURS = 24
WEEK_HOURS = 168


def hourly_exprs(template: str) -> list[str]:
    """Expand ``template`` into 24 SQL expressions, one per hour."""
    return [
        template.format(hour=hour, column=col_name)
        for hour, col_name in enumerate(HOUR_COLUMNS)
    ]


def hour_array(template: str) -> Column:
    """Build an array by evaluating ``template`` for each of the 24 hours."""
    return F.expr(f"array({', '.join(hourly_exprs(template))})")


def hour_total(template: str) -> Column:
    """Sum ``template`` over all 24 hours."""
    return F.expr(" + ".join(hourly_exprs(f"({template})")))


def sum_by_hour(col_name: str) -> Column:
    """Aggregate the hourly arrays in ``col_name`` into their element-wise sum."""
    return hour_array(f"sum({col_name}[{{hour}}])")


def mean_by_hour(col_name: str) -> Column:
    """Aggregate the hourly arrays in ``col_name`` into their element-wise mean."""
    return hour_array(f"avg({col_name}[{{hour}}])")


def zero_day_array() -> Column:
    """Return an array of 24 zeros, representing a day with no demand."""
    return F.array_repeat(F.lit(0.0), DAY_HOURS)


def reported_minutes() -> Column:
    """Sum the minutes across a raw usage row's hour columns, treating null and NaN as 0."""
    return hour_total("nanvl(coalesce({column}, 0d), 0d)")


def sum_raw_usage() -> Column:
    """Aggregate raw usage rows into an array of hourly sums, treating null and NaN as 0."""
    return hour_array("coalesce(sum(nanvl({column}, 0d)), 0d)")


def fill_null_hours(col_name: str, fallback_col: str) -> Column:
    """Fill nulls in the hourly array ``col_name`` with the corresponding elements of ``fallback_col``."""
    return F.expr(
        f"zip_with({col_name}, {fallback_col}, (own, other) -> coalesce(own, other))"
    )
