"""Exact arithmetic and small expression idioms.

Percentages and rounded durations are derived from exact integers: the
numerator and denominator are turned into unscaled decimals (counts as they
are, money in cents, times in microseconds) and divided with an exact floor
division, so rounding is half away from zero with no binary-float drift and
no dependence on how an engine scales decimal quotients.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def as_of_literal(as_of) -> Column:
    """A timestamp literal for the report time; accepts a string or datetime."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp")


def exact_div(a: Column, b: Column) -> Column:
    """Floor of a / b for non-negative whole numbers, exactly.

    ``a - a % b`` is a multiple of ``b``, so the decimal quotient is whole and
    carries no rounding.
    """
    a = a.cast(_WHOLE)
    b = b.cast(_WHOLE)
    return ((a - a % b) / b).cast(_WHOLE)


def round_half_up_quotient(num: Column, den: Column) -> Column:
    """round(num / den) to a whole number, half away from zero; NULL when den is 0."""
    n = num.cast(_WHOLE)
    d = den.cast(_WHOLE)
    sign = F.signum(n) * F.signum(d)
    q = exact_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, q * sign.cast(_WHOLE))


def percent_2dp(num: Column, den: Column, scale_units: int = 1) -> Column:
    """round(100 * num / den, 2) as decimal(10,2); NULL when den is 0 or NULL.

    ``scale_units`` turns decimal inputs into whole units first (100 for money
    with two decimals) so the division is exact.
    """
    n = (num * F.lit(scale_units)).cast(_WHOLE)
    d = (den * F.lit(scale_units)).cast(_WHOLE)
    hundredths = round_half_up_quotient(n * 10000, d)
    return (hundredths / F.lit(100)).cast("decimal(10,2)")


def micros_between(later: Column, earlier: Column) -> Column:
    """Whole microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def count_where(cond: Column) -> Column:
    """COUNT(*) FILTER (WHERE cond); a NULL condition does not count."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sorted_distinct_keep_null(col: Column) -> Column:
    """Distinct values sorted ascending, with a NULL kept once as the last element."""
    values = F.array_sort(F.collect_set(col))
    has_null = F.max(col.isNull().cast("int")) == 1
    return F.when(has_null, F.concat(values, F.array(F.lit(None).cast("string")))).otherwise(values)


def stable_uuid(*cols: Column) -> Column:
    """A UUID-shaped id derived from natural-key columns, so a rerun yields the same id."""
    h = F.sha2(F.concat_ws("|", *[c.cast("string") for c in cols]), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def arrival_order() -> Column:
    """The order in which requests apply: receipt time, then request id."""
    return F.struct(F.col("received_at"), F.col("request_id"))
