"""Column expressions: URL parts, cleaning rules and label mapping.

All are built from Spark's own SQL functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from recolens.functions.cleaning import (
    blank_group_to_null,
    fill_missing,
    is_blank,
    map_labels,
    sentinel_to_null,
)
from recolens.functions.urls import url_host, url_param

__all__ = [
    "blank_group_to_null",
    "fill_missing",
    "is_blank",
    "map_labels",
    "sentinel_to_null",
    "url_host",
    "url_param",
]
