"""Column-level building blocks: risk rules, time features and exact arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "CRITICAL_RISK",
    "HIGH_RISK",
    "MEDIUM_RISK",
    "LARGE_AMOUNT",
    "risk_tier",
    "is_large",
    "is_after_hours",
    "day_of_week",
    "is_weekend",
    "parse_utc",
    "in_range",
    "after",
    "is_status",
    "flag",
    "exact_ratio",
    "exact_mean",
    "decimal_lit",
    "minute_of",
]

# Risk-tier lower bounds (inclusive) and the large-amount threshold.
CRITICAL_RISK = Decimal("0.900")
HIGH_RISK = Decimal("0.700")
MEDIUM_RISK = Decimal("0.400")
LARGE_AMOUNT = Decimal("5000.00")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_lit(value) -> Column:
    """An exact decimal literal (never a double)."""
    return F.lit(Decimal(str(value)))


def risk_tier(score="risk_score") -> Column:
    """critical from 0.900, high from 0.700, medium from 0.400, else low (NULL too)."""
    s = _col(score)
    return (
        F.when(s >= decimal_lit(CRITICAL_RISK), "critical")
        .when(s >= decimal_lit(HIGH_RISK), "high")
        .when(s >= decimal_lit(MEDIUM_RISK), "medium")
        .otherwise("low")
    )


def is_large(amount="amount") -> Column:
    """amount >= 5000.00; NULL when the amount is NULL."""
    return _col(amount) >= decimal_lit(LARGE_AMOUNT)


def is_after_hours(hour="txn_hour") -> Column:
    """Hours 0-5 and 23 count as after hours; NULL when the hour is NULL."""
    h = _col(hour)
    return (h < 6) | (h >= 23)


def day_of_week(ts) -> Column:
    """Weekday with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(_col(ts)) - 1


def is_weekend(ts) -> Column:
    return F.dayofweek(_col(ts)).isin(1, 7)


ISO_TIME = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?\s?(Z|UTC|[+-]\d\d(:?\d\d)?)?)?$"


def parse_utc(text) -> Column:
    """ISO-8601 text to a timestamp; NULL (never an error) when it does not parse.

    A bare year or a time without a date is NULL too. The session zone is UTC, so text without an offset is read as UTC and text
    with one (``Z``, ``+01:00``) is converted.
    """
    return F.when(_col(text).rlike(ISO_TIME), _col(text).try_cast("timestamp"))


def in_range(ts, start, end) -> Column:
    """Inclusive at both ends; a NULL time is outside."""
    return _col(ts).between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))


def after(ts, as_of, seconds: int) -> Column:
    """Strictly after ``as_of - seconds``, with no upper bound."""
    start = _as_ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    return _col(ts) > start


def _as_ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def is_status(value: str, status="status") -> Column:
    """Exact comparison: other case forms and NULL do not match."""
    return F.coalesce(_col(status) == F.lit(value), F.lit(False))


def flag(cond: Column) -> Column:
    """A predicate where NULL means false."""
    return F.coalesce(cond, F.lit(False))


def exact_ratio(numerator, denominator, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both inputs must be whole numbers (counts, or sums already scaled to units).
    The quotient is an integer division on 38-digit decimals, so neither floating
    point nor an intermediate rounding is involved. NULL when the denominator is
    0 or NULL.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    # round(|n| / d) = floor((2 * |n| * 10^scale + d) / (2 * d)), in units of 10^-scale
    a = (F.abs(n) * F.lit(Decimal(2 * 10**scale)) + d).cast("decimal(38,0)")
    b = (d * F.lit(Decimal(2))).cast("decimal(38,0)")
    units = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(n < 0, -units).otherwise(units)
    value = (signed * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")
    return F.when(d > 0, value)


def exact_mean(total, count, in_scale: int, out_scale: int) -> Column:
    """Mean of a decimal column from its sum (scale ``in_scale``) and count.

    Rounded half away from zero to ``out_scale`` places without going through
    ``avg``, which would round once already at its own result scale.
    """
    units = (_col(total) * F.lit(Decimal(10**in_scale))).cast("decimal(38,0)")
    den = _col(count).cast("decimal(38,0)") * F.lit(Decimal(10**in_scale))
    return exact_ratio(units, den, out_scale)


def minute_of(ts) -> Column:
    return F.date_trunc("minute", _col(ts))
