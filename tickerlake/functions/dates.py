"""Integer ``yyyyMMdd`` date keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO year-month-day text; month and day may be unpadded ("2024-5-3").
_ISO_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _key(day: Column) -> Column:
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def date_key(text: Column) -> Column:
    """ISO date text to ``yyyyMMdd``; null unless it is a real calendar date."""
    return F.when(text.rlike(_ISO_DAY), _key(F.try_to_date(text, "yyyy-M-d")))


def bar_date_key(ts_ntz: Column) -> Column:
    """The calendar day of a local (time-zone-free) timestamp as ``yyyyMMdd``."""
    return _key(ts_ntz)


def key_to_date(key: Column) -> Column:
    """``yyyyMMdd`` integer to a DATE."""
    return F.try_to_date(key.cast("string"), "yyyyMMdd")


def months_back_key(as_of: Column, months: int) -> Column:
    """The ``yyyyMMdd`` key of ``as_of`` shifted back by calendar months."""
    return _key(F.add_months(as_of, -months))
