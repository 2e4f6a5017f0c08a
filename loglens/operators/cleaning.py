"""Cleaning of the formatted log into typed access rows.

A formatted line passes two filters - its URL mentions site content and it
has exactly four fields - and is then either rejected for the first reason
that applies or turned into the eight-column clean row.  Reasons are tested in
a fixed order: ``bad_traffic``, ``short_url``, ``bad_id``, ``short_time``,
``null_in_url``.  Every step is a column expression, so a whole cleaning run is
one scan, one projection and one broadcast lookup of the IP ranges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens import schemas, settings
from loglens.functions.text import whole_match
from loglens.functions.timefmt import day_of_local_time
from loglens.functions.urls import BAD_ID, CMS_ID, CMS_TYPE, SHORT_URL, URL_CLASS_COLUMNS, contains_any, with_url_class
from loglens.operators.geo import enrich_ip_city

_SIGNED_DIGITS = r"[+-]?[0-9]+"


def filter_content_urls(formatted: DataFrame, keywords=settings.CONTENT_KEYWORDS) -> DataFrame:
    """Keep rows whose URL contains a keyword anywhere, case-sensitively.

    Rows without a URL (fewer than two fields) are dropped.
    """
    return formatted.where(contains_any(F.col("url"), keywords))


def filter_field_count(formatted: DataFrame, fields: int = 4) -> DataFrame:
    """Keep rows with exactly ``fields`` fields (counted without trailing empties)."""
    return formatted.where(F.col("n_fields") == fields)


def _traffic_number(traffic: Column) -> Column:
    return whole_match(traffic, _SIGNED_DIGITS).try_cast("bigint")


def _short_time(time: Column) -> Column:
    return F.length(time) < 10


def with_reject_reason(formatted: DataFrame, prefix: str = settings.SITE_PREFIX) -> DataFrame:
    """Add the URL classification columns, ``_traffic`` and ``reject_reason``.

    ``reject_reason`` is the first reason a filtered line is rejected, or NULL
    when it is kept.  The classification columns are those of ``with_url_class``.
    """
    staged = with_url_class(formatted, "url", prefix).withColumn("_traffic", _traffic_number(F.col("traffic")))
    reason = (
        F.when(F.col("_traffic").isNull(), F.lit("bad_traffic"))
        .when(F.col(SHORT_URL), F.lit("short_url"))
        .when(F.col(BAD_ID), F.lit("bad_id"))
        .when(_short_time(F.col("time")), F.lit("short_time"))
        .when(F.col("url").contains("null"), F.lit("null_in_url"))
    )
    return staged.withColumn("reject_reason", reason)


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*URL_CLASS_COLUMNS, "_traffic")


def classify_content(filtered: DataFrame, prefix: str = settings.SITE_PREFIX) -> DataFrame:
    """Add ``cmsType``, ``cmsId`` and ``reject_reason`` (``short_url``/``bad_id``).

    Rejected rows get NULL type and id; URLs with fewer than two path segments
    get the empty type and id 0.
    """
    staged = with_url_class(filtered, "url", prefix)
    reason = F.when(F.col(SHORT_URL), F.lit("short_url")).when(F.col(BAD_ID), F.lit("bad_id"))
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return staged.withColumns(
        {"cmsType": F.when(ok, F.col(CMS_TYPE)), "cmsId": F.when(ok, F.col(CMS_ID))}
    ).drop(*URL_CLASS_COLUMNS)


def derive_day(filtered: DataFrame) -> DataFrame:
    """Add ``dt`` (``yyyyMMdd``) from ``time`` and ``reject_reason`` ``short_time``.

    The date itself is not checked: ``not-a-date`` gives ``notadate``.
    """
    short = _short_time(F.col("time"))
    return filtered.withColumn("dt", F.when(~short, day_of_local_time(F.col("time")))).withColumn(
        "reject_reason", F.when(short, F.lit("short_time"))
    )


def type_access_records(
    filtered: DataFrame,
    ranges: DataFrame,
    prefix: str = settings.SITE_PREFIX,
    validate_ranges: bool = True,
) -> DataFrame:
    """Typed clean row, or the first reject reason, for each filtered line.

    Rejected rows carry NULL in all eight data columns.  The city comes from the
    IP range join.  Columns other than the four text fields and ``n_fields`` are
    kept in front (for example ``file`` and ``line_no``).
    """
    keep = [c for c in filtered.columns if c not in ("time", "url", "traffic", "ip", "n_fields", "value")]
    staged = with_reject_reason(filtered, prefix)
    enriched = enrich_ip_city(staged, ranges, "ip", "_city", validate=validate_ranges)
    ok = F.col("reject_reason").isNull()
    data = {
        "url": F.col("url"),
        "cmsType": F.col(CMS_TYPE),
        "cmsId": F.col(CMS_ID),
        "traffic": F.col("_traffic"),
        "ip": F.col("ip"),
        "city": F.col("_city"),
        "time": F.col("time"),
        "dt": day_of_local_time(F.col("time")),
    }
    return enriched.select(
        *keep,
        *[F.when(ok, data[c]).alias(c) for c in schemas.CLEAN_COLUMNS],
        "reject_reason",
    )


def drop_rejected(typed: DataFrame) -> DataFrame:
    """Keep only rows without a reject reason, as the eight clean columns."""
    return typed.where(F.col("reject_reason").isNull()).select(*schemas.CLEAN_COLUMNS)


def clean_rows(
    formatted: DataFrame,
    ranges: DataFrame,
    keywords=settings.CONTENT_KEYWORDS,
    prefix: str = settings.SITE_PREFIX,
    validate_ranges: bool = True,
) -> DataFrame:
    """Clean access rows of a formatted log: filter, type, drop rejects, add the city.

    The range lookup runs after the rejects are gone, so rejected lines never
    reach the join.
    """
    filtered = filter_field_count(filter_content_urls(formatted, keywords))
    kept = with_reject_reason(filtered, prefix).where(F.col("reject_reason").isNull())
    rows = kept.select(
        "url",
        F.col(CMS_TYPE).alias("cmsType"),
        F.col(CMS_ID).alias("cmsId"),
        F.col("_traffic").alias("traffic"),
        "ip",
        "time",
        day_of_local_time(F.col("time")).alias("dt"),
    )
    if ranges is None:
        return rows.withColumn("city", F.lit(None).cast("string")).select(*schemas.CLEAN_COLUMNS)
    with_city = enrich_ip_city(rows, ranges, "ip", "city", validate=validate_ranges)
    return with_city.select(*schemas.CLEAN_COLUMNS)


def _outcome(keywords, fields: int) -> Column:
    has_keyword = F.coalesce(contains_any(F.col("url"), keywords), F.lit(False))
    return (
        F.when(~has_keyword, F.lit("no_keyword"))
        .when(F.col("n_fields") != fields, F.lit("field_count"))
        .otherwise(F.coalesce(F.col("reject_reason"), F.lit(settings.KEPT_OUTCOME)))
    )


def staged_outcomes(
    formatted: DataFrame,
    keywords=settings.CONTENT_KEYWORDS,
    prefix: str = settings.SITE_PREFIX,
    fields: int = 4,
) -> DataFrame:
    """Formatted lines with ``outcome`` and the typed helper columns kept.

    Feed the result to ``clean_from_staged`` to get clean rows without
    classifying the lines a second time.
    """
    return with_reject_reason(formatted, prefix).withColumn("outcome", _outcome(keywords, fields))


def clean_from_staged(staged: DataFrame, ranges: DataFrame | None, validate_ranges: bool = True) -> DataFrame:
    """Clean rows of lines whose ``outcome`` is ``kept``, with the city added.

    Without ``ranges`` the city is NULL, for reports that never read it.
    """
    rows = staged.where(F.col("outcome") == settings.KEPT_OUTCOME).select(
        "url",
        F.col(CMS_TYPE).alias("cmsType"),
        F.col(CMS_ID).alias("cmsId"),
        F.col("_traffic").alias("traffic"),
        "ip",
        "time",
        day_of_local_time(F.col("time")).alias("dt"),
    )
    if ranges is None:
        return rows.withColumn("city", F.lit(None).cast("string")).select(*schemas.CLEAN_COLUMNS)
    with_city = enrich_ip_city(rows, ranges, "ip", "city", validate=validate_ranges)
    return with_city.select(*schemas.CLEAN_COLUMNS)


def with_outcome(
    formatted: DataFrame,
    keywords=settings.CONTENT_KEYWORDS,
    prefix: str = settings.SITE_PREFIX,
    fields: int = 4,
) -> DataFrame:
    """Add ``outcome``: what cleaning does with each formatted line.

    ``no_keyword``, ``field_count``, a reject reason, or ``kept`` - tested in
    that order.  Needs the columns of ``parse_formatted_lines``.
    """
    staged = staged_outcomes(formatted, keywords, prefix, fields)
    return _drop_helpers(staged).drop("reject_reason")


def reject_summary(outcomes: DataFrame) -> DataFrame:
    """Number of lines per outcome.  Columns: ``outcome, lines``."""
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def line_accounting(outcomes: DataFrame) -> DataFrame:
    """Per file: input lines against kept, filtered and rejected lines.

    ``lines = kept + filtered + rejected`` holds for every file.
    """
    outcome = F.col("outcome")
    filtered = outcome.isin(*settings.FILTER_OUTCOMES)
    kept = outcome == settings.KEPT_OUTCOME
    return outcomes.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kept, 1)).alias("kept"),
        F.count(F.when(filtered, 1)).alias("filtered"),
        F.count(F.when(~kept & ~filtered, 1)).alias("rejected"),
    )


def quarantine_rejected_lines(outcomes: DataFrame, origin=("file", "line_no")) -> DataFrame:
    """Lines passing both filters but rejected, with their reason and origin.

    Needs the ``origin`` columns, ``value`` and ``outcome``.
    Columns: the origin columns, ``value``, ``reason``.
    """
    outcome = F.col("outcome")
    rejected = ~outcome.isin(*settings.FILTER_OUTCOMES) & (outcome != settings.KEPT_OUTCOME)
    return outcomes.where(rejected).select(*origin, "value", outcome.alias("reason"))
