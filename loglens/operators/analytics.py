"""Traffic analytics over the clean access table.

All reports here are hash aggregations (partial aggregation before the
shuffle, so a hot address or a popular video is pre-summed on every task) and,
for top-N, ``rank`` windows with a cut-off that Spark plans as a group limit.
Per-day totals are tiny (one row per day) and are joined back; adaptive
execution broadcasts them once their real size is known.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens import settings
from loglens.functions.text import whole_match
from loglens.functions.timefmt import day_of_local_time, fallback_local_time, is_calendar_day, is_local_time_text
from loglens.operators import cleaning
from loglens.operators.reports import content_hits

# Content types cut from mobile-host URLs, whose prefix is one character shorter.
MOBILE_TYPES = ("ideo", "ode", "rticle")


def daily_hits_by_type(clean: DataFrame) -> DataFrame:
    """Hits and distinct ids per day and content type, every type included."""
    return clean.groupBy("dt", "cmsType").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("cmsId").alias("ids"),
    )


def city_daily_hits(clean: DataFrame, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Hits and distinct content ids per day and city for one content type.

    The city is taken as stored: NULL, empty and differently spelled names are
    separate groups.
    """
    return (
        clean.where(F.col("cmsType") == F.lit(kind))
        .groupBy("dt", "city")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("cmsId").alias("videos"))
    )


def daily_traffic_bytes(clean: DataFrame) -> DataFrame:
    """Total and largest response bytes, and hits, per day and content type."""
    return clean.groupBy("dt", "cmsType").agg(
        F.sum("traffic").cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("hits"),
        F.max("traffic").alias("max_bytes"),
    )


def daily_unique_visitors(clean: DataFrame, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Hits and exact distinct client addresses per day and content id."""
    return (
        clean.where(F.col("cmsType") == F.lit(kind))
        .groupBy("dt", "cmsId")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("visitors"))
    )


def _day_totals(clean: DataFrame, name: str) -> DataFrame:
    return clean.groupBy("dt").agg(F.count(F.lit(1)).alias(name))


def hot_ip_report(clean: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the client addresses with the most requests, ties at the cut kept.

    ``ip_rank`` is 1 plus the number of addresses of the day with more hits;
    ``share`` is the address's hits over all rows of the day.
    """
    per_ip = clean.groupBy("dt", "ip").agg(F.count(F.lit(1)).alias("hits"))
    window = Window.partitionBy("dt").orderBy(F.col("hits").desc())
    ranked = per_ip.withColumn("ip_rank", F.rank().over(window)).where(F.col("ip_rank") <= n)
    totals = _day_totals(clean, "_day_rows")
    return ranked.join(totals, "dt").select(
        "dt", "ip", "hits", "ip_rank", (F.col("hits") / F.col("_day_rows")).alias("share")
    )


def _valid_clock_rows(clean: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    return clean.where(is_local_time_text(F.col("time")) & (F.col("time") != fallback_local_time(zone)))


def hourly_content_hits(clean: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Hits per day, hour of day and content type (the daily traffic curve).

    Only rows whose time reads ``yyyy-MM-dd HH:mm:ss`` count, and the fallback
    time of unreadable log times is left out.
    """
    rows = _valid_clock_rows(clean, zone)
    return rows.groupBy("dt", F.col("time").substr(12, 2).try_cast("int").alias("hour"), "cmsType").agg(
        F.count(F.lit(1)).alias("hits")
    )


def top_content_all_days(clean: DataFrame, n: int = 10, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Content ids ranked by hits over all days, ties sharing a rank, top ``n`` kept.

    ``days`` is the number of distinct days with hits.  The rank window has no
    partition, but its cut-off is planned as a per-task group limit before the
    single-partition exchange, so only candidates are gathered.
    """
    per_id = (
        clean.where(F.col("cmsType") == F.lit(kind))
        .groupBy("cmsId")
        .agg(F.count(F.lit(1)).alias("times"), F.count_distinct("dt").alias("days"))
    )
    ranked = per_id.withColumn("times_rank", F.rank().over(Window.orderBy(F.col("times").desc())))
    return ranked.where(F.col("times_rank") <= n).select("cmsId", "times", "times_rank", "days")


def mobile_type_hits(clean: DataFrame, types=MOBILE_TYPES) -> DataFrame:
    """Hits and distinct ids per day of the types cut from mobile-host URLs."""
    return (
        clean.where(F.col("cmsType").isin(*types))
        .groupBy("dt", "cmsType")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("cmsId").alias("ids"))
    )


def unknown_city_report(clean: DataFrame, unknown: str = settings.UNKNOWN_CITY) -> DataFrame:
    """Per day, how many rows lack a usable city (NULL, ``unknown`` or blank)."""
    city = F.col("city")
    blank = F.regexp_replace(city, "^ +| +\\z", "") == ""
    missing = city.isNull() | (city == F.lit(unknown)) | blank
    return (
        clean.groupBy("dt")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(missing, 1)).alias("unknown_rows"))
        .withColumn("unknown_share", F.col("unknown_rows") / F.col("rows"))
    )


def day_partition_inventory(clean: DataFrame) -> DataFrame:
    """Per day: rows, distinct (type, id) pairs and the first and last time text.

    Rows are counted per distinct time first, so the least and greatest text are
    sought among the seconds of a day and not among all its rows.
    """
    times = clean.groupBy("dt", "time").agg(F.count(F.lit(1)).alias("rows"))
    days = times.groupBy("dt").agg(
        F.sum("rows").alias("rows"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    ids = clean.groupBy(F.col("dt").alias("_dt")).agg(F.count_distinct("cmsType", "cmsId").alias("ids"))
    return days.join(ids, F.col("dt").eqNullSafe(F.col("_dt"))).select("dt", "rows", "ids", "first_time", "last_time")


def repeated_clean_rows(clean: DataFrame) -> DataFrame:
    """Distinct clean rows that occur more than once, with their number of copies.

    All eight columns are compared exactly; NULL matches NULL.
    """
    columns = list(clean.columns)
    return (
        clean.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def video_hits_trend(
    clean: DataFrame,
    first_day: str = "20240301",
    days: int = 14,
    min_active_days: int = 3,
    kind: str = settings.REPORT_KIND,
) -> DataFrame:
    """Least-squares trend of each content id's daily hits over a run of days.

    Day ``first_day`` has index 0; days without hits count as 0.  The fit uses
    the closed form over the fixed day indexes, so it is one aggregation: the
    slope is ``(sum(d*y) - mean(d)*sum(y)) / sum((d - mean(d))^2)``.  Ids with
    hits on fewer than ``min_active_days`` days are left out.
    """
    start = F.to_date(F.lit(first_day), "yyyyMMdd")
    first = datetime.strptime(first_day, "%Y%m%d")
    day_list = [(first + timedelta(days=i)).strftime("%Y%m%d") for i in range(days)]
    per_day = (
        clean.where((F.col("cmsType") == F.lit(kind)) & F.col("dt").isin(*day_list))
        .groupBy("cmsId", "dt")
        .agg(F.count(F.lit(1)).alias("y"))
        .withColumn("d", F.date_diff(F.try_to_date(F.col("dt"), "yyyyMMdd"), start))
    )
    mean_d = (days - 1) / 2.0
    sxx = sum((i - mean_d) ** 2 for i in range(days))
    fitted = per_day.groupBy("cmsId").agg(
        F.sum(F.col("d") * F.col("y")).alias("_sdy"),
        F.sum("y").alias("total"),
        F.count(F.lit(1)).alias("days_active"),
    )
    slope = (F.col("_sdy") - F.lit(mean_d) * F.col("total")) / F.lit(sxx)
    return fitted.where(F.col("days_active") >= min_active_days).select(
        "cmsId",
        slope.alias("slope"),
        (F.col("total") / F.lit(float(days)) - slope * F.lit(mean_d)).alias("intercept"),
        "days_active",
        F.col("total").cast("bigint").alias("total"),
    )


def report_reconciliation(clean: DataFrame, stored: DataFrame, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Compare fresh daily content hits with a stored daily report.

    Only days present on both sides are compared.  A (day, id) is reported unless
    it is stored exactly once with the fresh count.  ``stored_times`` is the
    largest stored count and ``copies`` the number of stored rows (0 if none).
    ``stored`` has ``dt, cms_id, times``.
    """
    fresh = content_hits(clean, kind).withColumnRenamed("times", "new_times")
    kept = stored.groupBy("dt", F.col("cms_id").alias("cmsId")).agg(
        F.max("times").alias("stored_times"), F.count(F.lit(1)).alias("copies")
    )
    both_days = fresh.select("dt").distinct().join(kept.select("dt").distinct(), "dt")
    joined = fresh.join(both_days, "dt", "left_semi").join(
        kept.join(both_days, "dt", "left_semi"), ["dt", "cmsId"], "full"
    )
    copies = F.coalesce(F.col("copies"), F.lit(0).cast("bigint"))
    matches = (copies == 1) & (F.col("stored_times") == F.col("new_times"))
    return joined.where(~F.coalesce(matches, F.lit(False))).select(
        "dt", "cmsId", "new_times", "stored_times", copies.alias("copies")
    )


def visitor_retention(clean: DataFrame) -> DataFrame:
    """Of the addresses first seen on a day, how many have requests so many days later.

    Only calendar days count (see ``is_calendar_day``).  Each address is reduced to its set
    of days before any shuffle.  Columns: ``first_dt, days_later, visitors, share``.
    """
    date = F.try_to_date("dt", settings.DAY_FORMAT)
    seen = clean.where(is_calendar_day(F.col("dt"))).select("ip", date.alias("day"))
    days = seen.groupBy("ip").agg(F.min("day").alias("first"), F.collect_set("day").alias("days"))
    returns = days.select("first", F.explode("days").alias("day"))
    counts = returns.groupBy("first", F.date_diff("day", "first").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first"))
    return counts.select(
        F.date_format("first", settings.DAY_FORMAT).alias("first_dt"),
        "days_later",
        "visitors",
        (F.col("visitors") / cohort).alias("share"),
    )


def any_host_hits(formatted: DataFrame, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Hits per day, host and content id of one type, whatever the host and scheme.

    ``formatted`` are parsed lines of the formatted log.  The path must read ``/KIND/ID``,
    where the id may end the URL or be followed by ``/``, ``?`` or ``#``.  A URL that begins
    with the path has an empty host.  Columns: ``dt, host, cmsId, times``.
    """
    page = rf"^(?:https?://([^/?#]*))?/{re.escape(kind)}/([+-]?[0-9]+)(?:[/?#]|\z)"
    lines = cleaning.filter_field_count(cleaning.filter_content_urls(formatted))
    usable = whole_match(F.col("traffic"), "[+-]?[0-9]+").try_cast("bigint").isNotNull()
    usable = usable & (F.length("time") >= 10) & ~F.col("url").contains("null") & F.col("url").rlike(page)
    hits = lines.where(usable).select(
        day_of_local_time(F.col("time")).alias("dt"),
        F.regexp_extract("url", page, 1).alias("host"),
        F.regexp_extract("url", page, 2).try_cast("bigint").alias("cmsId"),
    )
    return hits.where(F.col("cmsId").isNotNull()).groupBy("dt", "host", "cmsId").agg(F.count(F.lit(1)).alias("times"))
