"""Readers for the datasets of the pipeline."""

from loglens.sources.logs import (
    load_table,
    parse_delimited,
    parse_formatted_lines,
    read_clean_log,
    read_delimited,
    read_log_lines,
)

__all__ = [
    "load_table",
    "parse_delimited",
    "parse_formatted_lines",
    "read_clean_log",
    "read_delimited",
    "read_log_lines",
]
