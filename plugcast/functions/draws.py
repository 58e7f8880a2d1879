"""Hash-based random numbers that are deterministic across task retries and repartitioning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(*keys: Column | str) -> Column:
    """Return a uniform sample from the open interval (0, 1), determined only by the values of ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def normal_draw(*keys: Column | str) -> Column:
    """Return a standard normal sample (Box-Muller), determined only by the values of ``keys``."""
    radius = F.sqrt(-2 * F.ln(uniform_draw(*keys, F.lit("radius"))))
    return radius * F.cos(math.tau * uniform_draw(*keys, F.lit("angle")))
