"""Money and rounding expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that aggregates skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def to_number(text: Column) -> Column:
    """Decimal or scientific number text as a double; null for anything else, such as ``NaN`` or ``1.5d``."""
    plain = text.rlike(r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$")
    return F.when(plain, text.try_cast("double"))


def to_cents(text: Column) -> Column:
    """A number or numeric text in dollars to integer cents, truncating the double product toward zero."""
    return (to_number(text) * 100).try_cast("bigint")


def to_integer(text: Column) -> Column:
    """Integer text to BIGINT; null when it is not an integer."""
    return text.try_cast("bigint")


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round to 9 decimals, then half away from zero to ``places``; stays a double."""
    return F.round(c.cast("decimal(28,9)"), places).cast("double")


def cents_to_dollars(cents: Column) -> Column:
    """Integer cents to dollars, rounded to 2 places; null becomes 0.0."""
    return F.coalesce(round_half_up(cents.cast("double") / 100), F.lit(0.0))
