"""Daily hit reports over the clean access table.

Counting uses a partial (map-side) and a final hash aggregate, which absorbs
skew from popular content before the shuffle.  Rankings use ``rank`` windows
filtered by a cut-off; Spark turns that filter into a per-partition group limit
on both sides of the shuffle, so only candidate rows move.
"""

from datetime import datetime, timedelta
from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens import settings

#: Low bits of an id that one block of the numbering spans: at most 65,536 ids.
ID_BLOCK_BITS = 16


def select_day_and_type(clean: DataFrame, day: str, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Rows of one day and one content type, compared exactly.

    On a day-partitioned table the ``dt`` test prunes folders; on Parquet files
    both tests are pushed into the scan.
    """
    return clean.where((F.col("dt") == F.lit(day)) & (F.col("cmsType") == F.lit(kind)))


def content_hits(clean: DataFrame, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Hits per day and content id of one type, for every day present.

    Repeated rows each count.  Columns: ``dt, cmsId, times``.
    """
    return (
        clean.where(F.col("cmsType") == F.lit(kind))
        .groupBy("dt", "cmsId")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def daily_content_hits(clean: DataFrame, day: str, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Hits per content id of one type on one day.  Columns: ``dt, cmsId, times``."""
    return (
        select_day_and_type(clean, day, kind)
        .groupBy("dt", "cmsId")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def city_content_hits(clean: DataFrame, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Hits per day, city and content id of one type, for every day present.

    The city is taken exactly as stored; NULL is a city of its own.
    Columns: ``dt, city, cmsId, times``.
    """
    return (
        clean.where(F.col("cmsType") == F.lit(kind))
        .groupBy("dt", "city", "cmsId")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def daily_city_hits(clean: DataFrame, day: str, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Hits per city and content id of one type on one day.

    Columns: ``dt, city, cmsId, times``.
    """
    return (
        select_day_and_type(clean, day, kind)
        .groupBy("dt", "city", "cmsId")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def rank_within_city(city_hits: DataFrame) -> DataFrame:
    """Add ``times_rank``: 1 plus the number of rows of the same day and city with more hits.

    Ties share a rank and leave gaps (9, 8, 8, 7 rank 1, 2, 2, 4).
    """
    window = Window.partitionBy("dt", "city").orderBy(F.col("times").desc())
    return city_hits.withColumn("times_rank", F.rank().over(window))


def top_per_city(city_hits: DataFrame, n: int = settings.TOP_N_PER_CITY) -> DataFrame:
    """Rows of ``rank_within_city`` with rank at most ``n``; ties at the cut are kept."""
    return rank_within_city(city_hits).where(F.col("times_rank") <= n)


def top_content_per_city(
    clean: DataFrame,
    day: str,
    kind: str = settings.REPORT_KIND,
    n: int = settings.TOP_N_PER_CITY,
) -> DataFrame:
    """Each city's top ``n`` content ids of one day, ties at the cut kept.

    Columns: ``dt, city, cmsId, times, times_rank``.
    """
    return top_per_city(daily_city_hits(clean, day, kind), n).select("dt", "city", "cmsId", "times", "times_rank")


def top_content(
    clean: DataFrame,
    day: str,
    kind: str = settings.REPORT_KIND,
    n: Optional[int] = None,
) -> DataFrame:
    """One day's content ids by hits, most hit first, ties broken by id.

    ``position`` numbers the rows from 1 with no ties.  With ``n`` only positions
    1 to ``n`` remain.  Columns: ``dt, cmsId, times, position``.
    """
    return order_by_hits(daily_content_hits(clean, day, kind), n)


def order_by_hits(hits: DataFrame, n: Optional[int] = None) -> DataFrame:
    """Number rows of one day's ``dt, cmsId, times`` by hits (desc), then id (asc).

    Ids are numbered within blocks of equal hits and nearby ids.  A running sum
    over the blocks' sizes then gives each block its first position, so no task
    holds the whole day.  With ``n`` the rows are first cut to the top ``n`` by a
    distributed top-k.
    """
    if n is not None:
        order = [F.col("times").desc(), F.col("cmsId").asc()]
        position = F.row_number().over(Window.partitionBy("dt").orderBy(*order))
        return hits.orderBy(*order).limit(n).select("dt", "cmsId", "times", position.alias("position")).orderBy("position")
    blocks = hits.withColumn("_block", F.coalesce(F.shiftright("cmsId", ID_BLOCK_BITS), F.lit(-(2**63))))
    earlier = Window.partitionBy("dt").orderBy(F.col("times").desc(), "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        blocks.groupBy("dt", "times", "_block")
        .agg(F.count(F.lit(1)).alias("_ids"))
        .withColumn("_before", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)))
        .drop("_ids")
    )
    place = F.row_number().over(Window.partitionBy("dt", "times", "_block").orderBy("cmsId"))
    position = (F.col("_before") + F.col("_place")).cast("int")
    numbered = blocks.withColumn("_place", place).join(before, ["dt", "times", "_block"])
    return numbered.select("dt", "cmsId", "times", position.alias("position")).orderBy("position")


def city_rank_changes(
    clean: DataFrame,
    day: str,
    kind: str = settings.REPORT_KIND,
    n: int = settings.TOP_N_PER_CITY,
) -> DataFrame:
    """How each city's top ``n`` changed from the previous day to ``day``.

    One row per (city, content id) ranked in either day: ``times_rank`` on the
    day and ``prev_rank`` the day before (NULL where not ranked), and
    ``change`` ``entered``, ``stayed`` or ``left``.  A NULL city is a city of
    its own.  Columns: ``dt, city, cmsId, times_rank, prev_rank, change``.
    """
    previous = (datetime.strptime(day, "%Y%m%d") - timedelta(days=1)).strftime("%Y%m%d")
    hits = city_content_hits(clean.where(F.col("dt").isin(day, previous)), kind)
    ranked = top_per_city(hits, n)
    today = ranked.where(F.col("dt") == day).select(
        F.col("city").alias("_city"), F.col("cmsId").alias("_id"), "times_rank"
    )
    before = ranked.where(F.col("dt") == previous).select(
        F.col("city").alias("_pcity"), F.col("cmsId").alias("_pid"), F.col("times_rank").alias("prev_rank")
    )
    same = F.col("_city").eqNullSafe(F.col("_pcity")) & (F.col("_id") == F.col("_pid"))
    joined = today.join(before, same, "full")
    change = (
        F.when(F.col("prev_rank").isNull(), F.lit("entered"))
        .when(F.col("times_rank").isNull(), F.lit("left"))
        .otherwise(F.lit("stayed"))
    )
    return joined.select(
        F.lit(day).alias("dt"),
        F.when(F.col("times_rank").isNotNull(), F.col("_city")).otherwise(F.col("_pcity")).alias("city"),
        F.coalesce(F.col("_id"), F.col("_pid")).alias("cmsId"),
        "times_rank",
        "prev_rank",
        change.alias("change"),
    )
