"""Splitting text into fields the way log producers and Java's split do.

Spark's ``split`` keeps empty fields at the end of a line; the log formats here
are defined with them dropped (a trailing tab is harmless, an empty last field
does not count).  ``split_fields`` gives that behaviour with built-in
expressions and reads its input once, so that a filter Catalyst pushes below
it stays small.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(text: Column, separator: str) -> Column:
    """Split ``text`` at every ``separator`` (one character) and drop empty
    fields at the end.

    An empty text gives one empty field.  So does a text made only of
    separators, which Java's split would turn into no field at all; callers
    that must tell the two apart test for it with ``only_separators``.
    """
    if len(separator) != 1:
        raise ValueError("separator must be one character")
    return F.split(F.rtrim(text, F.lit(separator)), re.escape(separator), -1)


def only_separators(text: Column, separator: str) -> Column:
    """True for a non-empty text made only of ``separator`` characters."""
    return (text != "") & (F.rtrim(text, F.lit(separator)) == "")


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (from 0) of an array of fields, NULL when absent."""
    return F.get(fields, index)


def strip_trailing_cr(text: Column) -> Column:
    """Drop one carriage return at the very end of a line."""
    return F.regexp_replace(text, "\\r\\z", "")


def whole_match(text: Column, pattern: str) -> Column:
    """``text`` when it matches ``pattern`` from start to end, else ``""``.

    One read of ``text``: useful to validate a value and use it in one step.
    """
    return F.regexp_extract(text, rf"(?s)^({pattern})\z", 1)
