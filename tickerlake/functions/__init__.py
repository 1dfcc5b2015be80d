"""Column expressions used by the jobs; all run inside the JVM (no Python UDFs)."""

from tickerlake.functions.dates import bar_date_key, date_key, key_to_date, months_back_key
from tickerlake.functions.numbers import cents_to_dollars, nan_to_null, round_half_up, to_cents, to_integer, to_number
from tickerlake.functions.records import failure_reason, present, records_of, records_of_one, value_of
from tickerlake.functions.text import number_text

__all__ = [
    "bar_date_key",
    "cents_to_dollars",
    "date_key",
    "failure_reason",
    "key_to_date",
    "months_back_key",
    "nan_to_null",
    "number_text",
    "present",
    "records_of",
    "records_of_one",
    "round_half_up",
    "to_cents",
    "to_integer",
    "to_number",
    "value_of",
]
