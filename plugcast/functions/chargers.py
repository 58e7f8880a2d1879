"""Column expressions for charger ids, types and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Connector codes for slow chargers. Any other code, including null, is treated as fast.
SLOW_CODES = ["02", "08"]
MINUTES_PER_CHARGER_HOUR = 60.0


def charger_type() -> Column:
    """Classify a row of the charger master table as ``S`` (slow) or ``F`` (fast)."""
    return F.when(F.col("chrgr_typ_cd").isin(SLOW_CODES), "S").otherwise("F")


def station_id() -> Column:
    """Concatenate the operator and station ids. The result can collide, so never use it as a key."""
    return F.concat("busi_id", "sta_id")


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Unlike ``trim``, this also removes tabs."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def has_chargers() -> Column:
    """Return whether ``chrgr_cnt`` is at least 1, as forecasting requires. A null count yields false."""
    return F.coalesce(F.col("chrgr_cnt") >= 1, F.lit(False))


def capacity_bounds() -> dict[str, Column]:
    """Return a series' upper and lower bounds on charging minutes per hour; null for an invalid count."""
    return {
        "cap_minutes": F.when(
            has_chargers(), F.col("chrgr_cnt") * MINUTES_PER_CHARGER_HOUR
        ),
        "floor_minutes": F.when(has_chargers(), 0.0),
    }
