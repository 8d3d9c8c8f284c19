"""Scalar column expressions: numeric text parsing, salary annualisation, clamping, errors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Survey answers that mean "no answer" in the salary column, compared as raw text.
SALARY_SENTINELS = ("NA", "0")

# Factors that turn a weekly or monthly amount into a yearly one.
PERIOD_FACTORS = {"Monthly": 12, "Weekly": 52}

# A plain decimal numeral: optional minus sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_not_sentinel(c: Column | str, sentinels: Iterable[str] = SALARY_SENTINELS) -> Column:
    """True when the value is not NULL and not exactly one of the sentinel strings."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*list(sentinels))


def strip_separators(c: Column | str, separator: str = ",") -> Column:
    """Remove every thousands separator from numeric text."""
    return F.replace(_col(c), F.lit(separator), F.lit(""))


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_plain_decimal(c: Column | str, scale: int = 18) -> Column:
    """Plain decimal numeral to ``decimal(38, scale)``, NULL when the text is not one."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal(38,{scale})"))


def annualize(
    amount: Column | str,
    period: Column | str,
    factors: dict[str, int] | None = None,
) -> Column:
    """Yearly amount, truncated toward zero to a whole number.

    ``amount`` is salary text as typed: commas are removed, surrounding white space ignored
    and the rest must be a plain decimal numeral, else the result is NULL.  The amount is
    multiplied by the factor of its period (exact, case-sensitive match: ``Monthly`` 12,
    ``Weekly`` 52); any other period, NULL included, counts as yearly.  The arithmetic is
    decimal, so large weekly or monthly amounts do not lose digits.
    """
    factors = PERIOD_FACTORS if factors is None else factors
    value = parse_plain_decimal(trim_whitespace(strip_separators(amount)))
    period = _col(period)
    factor = F.lit(1)
    for name, mult in factors.items():
        factor = F.when(period == F.lit(name), F.lit(mult)).otherwise(factor)
    scaled = value * factor.cast("decimal(4,0)")
    return scaled.try_cast("bigint")


def clamp(c: Column | str, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Limit a value to ``[lo, hi]``; NULL stays NULL and NaN stays NaN."""
    c = _col(c)
    return F.when(c.isNull() | F.isnan(c), c).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def squared_error(actual: Column | str, predicted: Column | str) -> Column:
    """Squared error ``(predicted - actual)^2``."""
    d = _col(predicted) - _col(actual)
    return d * d


def error_band(abs_error: Column | str, bands: int = 5) -> Column:
    """Band ``floor(e)`` of an absolute error rounded to 9 places, capped at ``bands - 1``."""
    e = F.round(_col(abs_error), 9)
    return F.least(F.floor(e), F.lit(bands - 1)).cast("int")
