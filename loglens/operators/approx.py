"""Approximate statistics with bounded memory per group.

* distinct visitors: HyperLogLog++ (``approx_count_distinct``);
* traffic percentiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters: a frequent-items sketch (``approx_top_k``);
* visitors over any span of days: one stored HyperLogLog sketch per day and id.

Each is a mergeable aggregation buffer, so Spark combines partial sketches on
every task before the shuffle and no group is ever gathered in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens import settings
from loglens.functions.timefmt import is_calendar_day

# Relative standard deviation of the distinct-count sketch (2% keeps 95% of
# estimates well within 10%).
VISITOR_RSD = 0.02

# Rank accuracy of the percentile summaries: rank error at most n / accuracy,
# a tenth of the one percent the report promises.
PERCENTILE_ACCURACY = 1_000


def approx_unique_visitors(clean: DataFrame, kind: str = settings.REPORT_KIND, rsd: float = VISITOR_RSD) -> DataFrame:
    """Exact hits and estimated distinct addresses per day and content id."""
    return (
        clean.where(F.col("cmsType") == F.lit(kind))
        .groupBy("dt", "cmsId")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.greatest(F.approx_count_distinct("ip", rsd).cast("double"), F.lit(1.0)).alias("visitors_est"),
        )
    )


def approx_traffic_percentiles(clean: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact rows and approximate median, 95th and 99th percentile of traffic
    per day and content type.  Each percentile is a value of the group."""
    q = F.percentile_approx("traffic", [0.5, 0.95, 0.99], accuracy)
    return (
        clean.groupBy("dt", "cmsType")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "dt",
            "cmsType",
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_content(
    clean: DataFrame,
    kind: str = settings.REPORT_KIND,
    min_share: float = 0.01,
    max_items_tracked: int = 100_000,
) -> DataFrame:
    """Heavy-hitter content ids over all days, with estimated hit counts.

    One pass with a frequent-items sketch of ``max_items_tracked`` counters.
    Ids whose estimate reaches three quarters of ``min_share`` of all rows of
    the type are returned, so every id at or above ``min_share`` is included
    and none below half of it.  Columns: ``cmsId, est_times``.
    """
    rows = clean.where(F.col("cmsType") == F.lit(kind))
    k = int(2 / min_share)
    summary = rows.agg(
        F.expr(f"approx_top_k(cmsId, {k}, {int(max_items_tracked)})").alias("_top"),
        F.count(F.lit(1)).alias("_total"),
    )
    items = summary.select("_total", F.explode("_top").alias("_t"))
    return items.where(F.col("_t.count") >= F.lit(0.75 * min_share) * F.col("_total")).select(
        F.col("_t.item").cast("bigint").alias("cmsId"),
        F.col("_t.count").cast("double").alias("est_times"),
    )


def daily_visitor_sketches(clean: DataFrame, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Per day and content id: hits, and a sketch of the addresses.  Columns: ``dt, cmsId, hits, sketch``.

    Store it by day; a new day adds its own rows and no old day is read again.
    """
    rows = clean.where((F.col("cmsType") == F.lit(kind)) & is_calendar_day(F.col("dt")))
    return rows.groupBy("dt", "cmsId").agg(F.count(F.lit(1)).alias("hits"), F.hll_sketch_agg("ip").alias("sketch"))


def visitors_over_days(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Hits and estimated distinct addresses per content id over the ``days`` days up to each day.

    ``sketches`` are rows of ``daily_visitor_sketches``; every day among them ends a span.
    Estimates have a standard error under 2 percent.  Columns: ``last_dt, cmsId, hits,
    visitors_est``.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spans = sketches.select(F.try_to_date("dt", settings.DAY_FORMAT).alias("day"), "cmsId", "hits", "sketch", later.alias("later"))
    spans = spans.withColumn("last_dt", F.date_format(F.date_add("day", F.col("later")), settings.DAY_FORMAT))
    ends = sketches.select(F.col("dt").alias("last_dt")).distinct()
    merged = spans.join(ends, "last_dt").groupBy("last_dt", "cmsId").agg(
        F.sum("hits").alias("hits"), F.hll_union_agg("sketch").alias("sketch")
    )
    # A sketch merged with itself forgets the order in which it was filled.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).cast("double")
    return merged.select("last_dt", "cmsId", "hits", estimate.alias("visitors_est"))
