"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls Python per row.
"""
from loglens.functions.text import field, split_fields, strip_trailing_cr
from loglens.functions.timefmt import day_of_local_time, local_time_seconds, normalize_log_time
from loglens.functions.urls import contains_any, url_host, with_url_class

__all__ = [
    "contains_any",
    "day_of_local_time",
    "field",
    "local_time_seconds",
    "normalize_log_time",
    "split_fields",
    "strip_trailing_cr",
    "url_host",
    "with_url_class",
]
