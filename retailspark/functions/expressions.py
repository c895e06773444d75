"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(col: Column | str, places: int = 2) -> Column:
    """Round with exact halves going up: ``floor(x * 10^p + 0.5) / 10^p``.

    Written out so that Spark and SQL engines agree on ties.
    """
    scale = float(10 ** places)
    return F.floor(_col(col) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later`` for zone-less timestamps."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later))


def whole_days_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed time floored to whole days: 23:00 to 01:00 is 0 days."""
    return F.floor(seconds_between(later, earlier) / F.lit(SECONDS_PER_DAY)).cast("long")


def zero_if_null(col: Column | str) -> Column:
    return F.coalesce(_col(col), F.lit(0))


MICROS = 1_000_000


def micro_units(col: Column | str) -> Column:
    """A money amount as a whole number of millionths, for exact sums."""
    return F.round(_col(col) * F.lit(float(MICROS))).cast("long")


def floor_div(n: Column, d: Column) -> Column:
    """Exact floor division of whole numbers held as decimal(38,0)."""
    n = n.cast("decimal(38,0)")
    d = d.cast("decimal(38,0)")
    return ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")


def mean_half_up(total: Column, count: Column, unit: int = 1, places: int = 2) -> Column:
    """``round_half_up(total / (count * unit), places)`` computed exactly.

    ``total`` is a whole-number sum (for money, in ``unit`` = millionths), so
    exact halves round up no matter in which order rows were summed:
    ``floor((2*10^p*total + count*unit) / (2*count*unit)) / 10^p``.
    """
    scale = 10 ** places
    t = total.cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    n = t * F.lit(2 * scale) + c * F.lit(unit)
    d = c * F.lit(2 * unit)
    return F.when(c > 0, (floor_div(n, d) / F.lit(scale)).cast("double"))
