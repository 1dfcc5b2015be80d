"""JSON payload handling.

Records are parsed as ``map<string,string>`` so that an absent key
and an explicit JSON null stay distinct (``map_contains_key`` versus a null
value), and numbers keep their text for later conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD = "map<string,string>"


def _is_json(body: Column) -> Column:
    """Whether a body is exactly one JSON value, of any size; repeated keys are allowed."""
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1
    return F.coalesce(alone, F.lit(False))


def failure_reason(status: Column, body: Column) -> Column:
    """Why a landed response cannot be used, or null if it can."""
    return (
        F.when(status >= 400, F.lit("status"))
        .when(body.isNull(), F.lit("no_body"))
        .when(~_is_json(body), F.lit("unparseable"))
    )


def _records(elements: Column) -> Column:
    return F.transform(elements, lambda e: F.coalesce(F.from_json(e, RECORD), F.create_map(F.lit(""), e)))


def records_of(body: Column, array_key: str) -> Column:
    """The record array under ``array_key`` of a JSON object body; null when absent or not an array.

    Elements are parsed one by one: one that is not an object becomes a record that has only
    the empty key, with the element's text, and the others are not affected.
    """
    return _records(F.from_json(body, f"struct<{array_key}: array<string>>")[array_key])


def records_of_one(body: Column, array_key: str) -> Column:
    """The same, but null unless the body is exactly one JSON value; both are found by reading it once."""
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<struct<{array_key}: array<string>>>")
    # As a lambda's variable, the parsed body is not computed anew for each use.
    return F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, _records(v[0][array_key])))[0]


def present(record: Column, key: str) -> Column:
    return F.map_contains_key(record, F.lit(key))


def value_of(record: Column, key: str) -> Column:
    return record[F.lit(key)]
