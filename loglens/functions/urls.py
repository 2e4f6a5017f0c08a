"""Content classification of page URLs.

The path after the site prefix reads ``<type>/<id>/...``.  Classification cuts
the prefix (or, when it is absent, the prefix's length minus one characters,
so that mobile-host URLs yield truncated types such as ``ideo``), drops the
query string, splits the path at ``/`` and reads the first two segments.

``with_url_class`` adds the result as columns in two projection steps, so the
split array is computed once per row and shared by every later test.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens import settings
from loglens.functions.once import with_columns_once
from loglens.functions.text import field, split_fields, whole_match

# A content id is an optionally signed run of decimal digits.
_SIGNED_DIGITS = r"[+-]?[0-9]+"

# Columns added by ``with_url_class``.
SHORT_URL = "_url_short"
BAD_ID = "_url_bad_id"
CMS_TYPE = "_url_type"
CMS_ID = "_url_id"
URL_CLASS_COLUMNS = (SHORT_URL, BAD_ID, CMS_TYPE, CMS_ID)


def with_url_class(df: DataFrame, url_col: str = "url", prefix: str | None = settings.SITE_PREFIX) -> DataFrame:
    """Add the classification of ``url_col`` as four columns.

    * ``_url_short``: the path would start past the end of the URL;
    * ``_url_bad_id``: two or more segments, but the second is not a signed 64-bit number;
    * ``_url_type``: first segment, or ``""`` with fewer than two segments;
    * ``_url_id``: second segment as BIGINT, or 0 with fewer than two segments.

    Without a ``prefix`` the path begins after the host, whatever the host; a
    URL without ``http://`` or ``https://`` then counts as short.
    """
    url = F.col(url_col)
    if prefix is None:
        site = F.length(F.regexp_extract(url, "^https?://[^/?#]*/", 0))
        start = F.when(site > 0, site + 1).otherwise(F.length(url) + 2)
    else:
        start = F.instr(url, prefix) + len(prefix)  # 1-based start of the path
    path = F.substring_index(url.substr(start, F.lit(2147483647)), "?", 1)
    staged = with_columns_once(df, {SHORT_URL: (start - 1) > F.length(url), "_url_segs": split_fields(path, "/")})
    segs = F.col("_url_segs")
    two = F.size(segs) >= 2
    parsed_id = whole_match(field(segs, 1), _SIGNED_DIGITS).try_cast("bigint")
    staged = staged.withColumns({"_url_two": two, "_url_parsed": parsed_id, "_url_first": field(segs, 0)})
    two_col = F.col("_url_two")
    return staged.withColumns(
        {
            BAD_ID: two_col & F.col("_url_parsed").isNull(),
            CMS_TYPE: F.when(two_col, F.col("_url_first")).otherwise(F.lit("")),
            CMS_ID: F.when(two_col, F.col("_url_parsed")).otherwise(F.lit(0).cast("bigint")),
        }
    ).drop("_url_segs", "_url_two", "_url_parsed", "_url_first")


def contains_any(text: Column, keywords) -> Column:
    """True when ``text`` contains at least one keyword, case-sensitively."""
    return text.rlike("|".join(re.escape(word) for word in keywords))


def url_host(url: Column) -> Column:
    """Host of an ``http://`` or ``https://`` URL, NULL for any other text.

    The host is the text after ``://`` up to the first ``/``, ``?`` or ``#``.
    """
    return F.when(url.rlike("^https?://"), F.regexp_extract(url, "^https?://([^/?#]*)", 1))
