"""Rules over JSON kept in text columns (locations, user types, course trees)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCATION_LIST = "array<struct<id:string,type:string>>"
USER_TYPE_LIST = "array<struct<type:string,subType:string>>"
# Geography levels, from the top.
LOCATION_LEVELS = ("state", "district", "block", "cluster")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_one_value(c) -> Column:
    """True when the text is one JSON value and nothing else.

    Spark's JSON functions stop reading after the first value.  Followed by another element in
    a list, text after it becomes an error.
    """
    return F.equal_null(F.json_array_length(F.concat(F.lit("["), _col(c), F.lit(",0]"))), F.lit(2))


def is_json_object(c) -> Column:
    """True when the text parses as one JSON object."""
    return F.json_object_keys(_col(c)).isNotNull() & is_one_value(c)


def location_entries(c) -> Column:
    """``[{id, type}]`` text as an array of structs; bad or null JSON gives ``[]``."""
    parsed = F.from_json(_col(c), LOCATION_LIST)
    ok = F.json_array_length(_col(c)).isNotNull() & is_one_value(c)
    return F.when(ok & parsed.isNotNull(), parsed).otherwise(F.array().cast(LOCATION_LIST))


def first_location_id(entries, level: str) -> Column:
    """Id of the first entry whose type equals ``level`` ignoring case."""
    return F.get(F.filter(entries, lambda e: F.lower(e["type"]) == level), 0)["id"]


def profile_types(c, field: str) -> Column:
    """Distinct non-empty ``type`` (or ``subType``) values, first-seen order, comma-joined; else ''."""
    parsed = F.when(is_one_value(c), F.from_json(_col(c), USER_TYPE_LIST))
    values = F.filter(F.transform(parsed, lambda e: e[field]), lambda v: v.isNotNull() & (v != ""))
    return F.coalesce(F.array_join(F.array_distinct(values), ","), F.lit(""))
