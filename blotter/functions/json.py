"""Struct and JSON functions for documents.

``build_object`` is ``json_build_object``: ordered keys, nested objects and
null values kept. ``to_json_text`` renders a row the way a relational
database's row-to-JSON does: null fields are written as null and timestamps as
whole-second ISO text without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Write options that keep null fields and print zone-free timestamps as
# yyyy-MM-ddTHH:mm:ss, matching the database's row-to-JSON text.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


# Stored documents are read back as rows, so they keep every digit of a second.
STORE_OPTIONS = JSON_OPTIONS | {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Reads both.
READ_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def build_object(**fields) -> Column:
    """An object with the given keys in order; values are columns, names, or
    further objects."""
    return F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k)
                      for k, v in fields.items()])


def to_json_text(c, keep_nulls: bool = True) -> Column:
    """JSON text of a struct or array column."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_json(c, JSON_OPTIONS if keep_nulls else {})
