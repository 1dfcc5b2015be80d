"""Text rendering of report values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(c: Column) -> Column:
    """Shortest round-trip text of a number (``5.4``, ``0.0``, ``1.0E7``); 'None' for null."""
    return F.coalesce(c.cast("string"), F.lit("None"))
