"""Checks on how raw log lines were delivered: late files, re-deliveries, referrers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens import settings
from loglens.functions.once import with_columns_once
from loglens.functions.text import field, split_fields, whole_match
from loglens.functions.timefmt import (
    day_of_local_time,
    fallback_local_time,
    local_time_seconds,
    normalize_log_time,
)
from loglens.functions.urls import contains_any, url_host
from loglens.operators.fields import extract_access_fields


def _readable_lines(raw: DataFrame, zone: str) -> DataFrame:
    """Raw lines with enough tokens and a readable time, with ``log_time``."""
    fields = extract_access_fields(raw).where(F.col("reject_reason").isNull())
    with_time = with_columns_once(fields, {"log_time": normalize_log_time(F.col("time"), zone)})
    return with_time.where(F.col("log_time") != fallback_local_time(zone))


def file_hour_seconds(file: F.Column) -> F.Column:
    """Wall-clock seconds of the hour named by the ``yyyyMMddHH`` stamp that
    begins the last path segment of ``file``; NULL without a valid stamp."""
    stamp = whole_match(F.substring_index(file, "/", -1).substr(1, 10), "[0-9]{10}")
    return F.unix_seconds(F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit("yyyyMMddHH Z")))


def late_line_report(raw: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Per day of log time: lines, lines sitting in a later hourly file, and the
    largest delay in whole hours.

    A line is late when its local log time is before the start of the hour its
    file is named for.  Lines with too few tokens or an unreadable time are
    left out; re-delivered lines count each time.
    """
    lines = _readable_lines(raw, zone)
    lines = with_columns_once(
        lines, {"_log_s": local_time_seconds(F.col("log_time")), "_file_s": file_hour_seconds(F.col("file"))}
    )
    late = F.coalesce(F.col("_log_s") < F.col("_file_s"), F.lit(False))
    delay = F.floor((F.col("_file_s") - F.col("_log_s")) / 3600).cast("bigint")
    return lines.groupBy(day_of_local_time(F.col("log_time")).alias("dt")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max(F.when(late, delay)).alias("max_delay_hours"),
    )


def redelivered_lines(raw: DataFrame) -> DataFrame:
    """(file, line number) pairs delivered more than once, with their copies.

    Identical text at different line numbers is a repeated line, not a
    re-delivery, and does not appear.  Copies are counted without the text, which
    is then fetched for the repeated pairs alone.
    """
    copied = (
        raw.groupBy(F.col("file").alias("_file"), F.col("line_no").alias("_line"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    same = F.col("file").eqNullSafe(F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_line"))
    return raw.join(copied, same).groupBy("file", "line_no").agg(F.min("value").alias("value"), F.first("copies").alias("copies"))


def referrer_host_hits(
    raw: DataFrame,
    keywords=settings.CONTENT_KEYWORDS,
    zone: str = settings.LOCAL_ZONE,
) -> DataFrame:
    """Raw lines per day and host of their page-URL field (mostly the referrer).

    Only URLs starting with ``http://`` or ``https://`` count.  The day comes
    from the normalized log time, so unreadable times fall on the fallback day.
    ``content_lines`` counts the lines whose URL also names site content.
    """
    fields = extract_access_fields(raw).where(F.col("reject_reason").isNull())
    fields = with_columns_once(fields, {"_host": url_host(F.col("url"))})
    dt = day_of_local_time(normalize_log_time(F.col("time"), zone))
    content = F.coalesce(contains_any(F.col("url"), keywords), F.lit(False))
    return (
        fields.where(F.col("_host").isNotNull())
        .groupBy(dt.alias("dt"), F.col("_host").alias("host"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(content, 1)).alias("content_lines"))
    )


def daily_status_codes(raw: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Raw lines per day and response status.  Columns: ``dt, status, lines, share``.

    Lines with too few tokens do not count.  The status is taken as it stands, so
    a shifted line shows some other token; ``share`` is the part of the day's lines.
    """
    staged = with_columns_once(raw.select("value"), {"_tokens": split_fields(F.col("value"), " ")})
    tokens = F.col("_tokens")
    first, second = settings.RAW_TIME_TOKENS
    time = normalize_log_time(F.concat_ws(" ", field(tokens, first), field(tokens, second)), zone)
    lines = (
        staged.where(F.size(tokens) >= settings.RAW_MIN_TOKENS)
        .select(day_of_local_time(time).alias("dt"), field(tokens, settings.RAW_STATUS_TOKEN).alias("status"))
        .groupBy("dt", "status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("dt"))
    return lines.withColumn("share", share)
