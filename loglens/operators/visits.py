"""Sessionization of client requests into visits.

A visit is a run of one address's requests with no silence longer than a gap.
Rows of the same address and second always share a visit, so the rows are
first reduced to one row per (address, second, content) and per (address,
second).  Seconds are then ordered within each day of an address, a group of at
most 86,400 rows however busy the address is, and visits are carried over
midnight through one summary row per address and day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens import settings
from loglens.functions.timefmt import (
    epoch_seconds_to_local_text,
    fallback_local_time,
    is_local_time_text,
    local_time_seconds,
)

_DAY_SECONDS = 86_400

#: Seconds of an address whose rows are ordered together when a visit is followed in order.
_SLICE_SECONDS = 3_600


def _visited_contents(clean: DataFrame, gap_seconds: int, zone: str) -> DataFrame:
    """Rows ``_n`` per address, second ``_sec`` and content, with the first second ``_start`` of their visit."""
    rows = clean.where(is_local_time_text(F.col("time")) & (F.col("time") != fallback_local_time(zone)))
    rows = rows.withColumn("_sec", local_time_seconds(F.col("time"))).where(F.col("_sec").isNotNull())
    contents = rows.groupBy("ip", "_sec", "cmsType", "cmsId").agg(F.count(F.lit(1)).alias("_n"))

    # Starts within a day; whether its first second starts a visit depends on the day before.
    day = F.floor(F.col("_sec") / _DAY_SECONDS).alias("_day")
    in_day = Window.partitionBy("ip", "_day").orderBy("_sec")
    seconds = contents.select("ip", "_sec", day).distinct()
    starts = F.when(F.col("_sec") - F.lag("_sec").over(in_day) > gap_seconds, F.col("_sec"))
    seconds = seconds.withColumn("_start", starts).withColumn("_start", F.max("_start").over(in_day))

    days = seconds.groupBy("ip", "_day").agg(
        F.min("_sec").alias("_first"), F.max("_sec").alias("_last"), F.max("_start").alias("_last_start")
    )
    by_day = Window.partitionBy("ip").orderBy("_day")
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(by_day) > gap_seconds, F.lit(True))
    days = days.withColumn("_opened", F.when(opens, F.col("_first")))
    before = F.max(F.coalesce("_last_start", "_opened")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("ip", "_day", F.coalesce("_opened", before).alias("_carried"))

    per_second = seconds.join(days, ["ip", "_day"]).select("ip", "_sec", F.coalesce("_start", "_carried").alias("_start"))
    return contents.join(per_second, ["ip", "_sec"])


def sessionize_ip_visits(clean: DataFrame, gap_seconds: int = 1800, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """One row per visit: address, first and last time text, hits and distinct contents.

    Rows are ordered by local wall-clock time per address; a visit starts at the
    first row and at every row more than ``gap_seconds`` after the previous row
    (exactly ``gap_seconds`` stays in the visit).  Only times reading
    ``yyyy-MM-dd HH:mm:ss`` count, without the fallback time.  Visits may cross
    midnight.  Columns: ``ip, start_time, end_time, hits, contents``.
    """
    visits = (
        _visited_contents(clean, gap_seconds, zone)
        .groupBy("ip", "_start")
        .agg(
            F.max("_sec").alias("_end"),
            F.sum("_n").cast("bigint").alias("hits"),
            F.count_distinct("cmsType", "cmsId").alias("contents"),
        )
    )
    # Seconds rendered back as text equal the time text they were read from.
    start_time, end_time = (epoch_seconds_to_local_text(F.col(c), "UTC") for c in ("_start", "_end"))
    return visits.select("ip", start_time.alias("start_time"), end_time.alias("end_time"), "hits", "contents")


def next_content_report(
    clean: DataFrame, kind: str = settings.REPORT_KIND, gap_seconds: int = 1800, zone: str = settings.LOCAL_ZONE
) -> DataFrame:
    """How often visitors went from one content id of ``kind`` straight to another in a visit.

    Within a visit (see ``sessionize_ip_visits``) rows of ``kind`` count in order of time
    and, in the same second, of id; reloads are no step.  A busy address is ordered in
    slices of an hour, each joined to the one before through its last row.  Columns:
    ``cmsId, next_id, times, times_rank``, the rank among the ids that follow ``cmsId``.
    """
    rows = _visited_contents(clean, gap_seconds, zone).where(F.col("cmsType") == F.lit(kind))
    rows = rows.withColumn("_slice", F.floor(F.col("_sec") / _SLICE_SECONDS))
    row = F.struct("_sec", "cmsId", "_start")
    in_slice = Window.partitionBy("ip", "_slice").orderBy("_sec", "cmsId")
    within = rows.select(F.lag(row).over(in_slice).alias("before"), row.alias("after"))
    slices = rows.groupBy("ip", "_slice").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    by_slice = Window.partitionBy("ip").orderBy("_slice")
    between = slices.select(F.lag("last").over(by_slice).alias("before"), F.col("first").alias("after"))
    steps = within.union(between).where("before._start = after._start and before.cmsId <> after.cmsId")
    times = steps.groupBy(F.col("before.cmsId").alias("cmsId"), F.col("after.cmsId").alias("next_id")).agg(
        F.count(F.lit(1)).alias("times")
    )
    rank = F.rank().over(Window.partitionBy("cmsId").orderBy(F.col("times").desc()))
    return times.withColumn("times_rank", rank)


def landing_content_report(clean: DataFrame, gap_seconds: int = 1800, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Visits by the content they begin on, and how many of them open nothing else.

    Of several contents in a visit's first second the least type, then the least id counts.
    Columns: ``cmsType, cmsId, visits, bounces, bounce_share``.
    """
    content = F.struct("cmsType", "cmsId")
    visits = _visited_contents(clean, gap_seconds, zone).groupBy("ip", "_start").agg(
        F.min(F.struct("_sec", "cmsType", "cmsId")).alias("landing"), (F.min(content) == F.max(content)).alias("bounce")
    )
    bounces = F.count(F.when(F.col("bounce"), 1))
    return visits.groupBy("landing.cmsType", "landing.cmsId").agg(
        F.count(F.lit(1)).alias("visits"), bounces.alias("bounces"), (bounces / F.count(F.lit(1))).alias("bounce_share")
    )
