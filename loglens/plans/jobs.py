"""End-to-end jobs.

Each job builds one lazy DataFrame plan from its input to its output, so
Catalyst sees the whole chain (scan, projections, the broadcast range join,
aggregations) and pushes filters and column pruning into the scan.  Counts a
job reports alongside its output (lines rejected, rows kept) are collected
with ``DataFrame.observe`` during the write itself, not by a second pass.
"""

import functools
import re
import uuid
from dataclasses import dataclass, field
from typing import Dict, Optional

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglens import schemas, settings
from loglens.operators import cleaning, geo, reports
from loglens.operators.fields import extract_access_fields
from loglens.functions.marks import is_marked, mark
from loglens.functions.once import with_columns_once
from loglens.functions.text import field as array_field, split_fields
from loglens.functions.timefmt import day_of_local_time, is_calendar_day, normalize_log_time
from loglens.functions.urls import CMS_ID, CMS_TYPE
from loglens.sinks import catalog, files, jdbc, shared
from loglens.sources.logs import parse_formatted_lines, read_clean_log


@dataclass
class JobResult:
    """What a job wrote and counted."""

    rows: Optional[DataFrame] = None
    counts: Dict[str, int] = field(default_factory=dict)


def _outcome_counts(observation: Observation) -> Dict[str, int]:
    return {k: int(v) for k, v in observation.get.items() if v}


# --- format: raw log -> formatted text log ----------------------------------------

def format_rows(raw: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Raw lines as formatted rows (time, url, traffic, ip) plus ``reject_reason``.

    Lines with too few tokens keep NULL fields and ``short_line``.
    """
    fields = extract_access_fields(raw)
    return fields.withColumn("time", F.when(F.col("reject_reason").isNull(), normalize_log_time(F.col("time"), zone)))


def format_job(raw: DataFrame, output_path: str, zone: str = settings.LOCAL_ZONE) -> JobResult:
    """Write the formatted log of raw lines as tab-separated text to a new folder.

    Fails if ``output_path`` exists.  ``counts`` holds ``lines`` read and
    ``short_line`` lines dropped.  ``rows`` are the formatted rows (lazy).
    """
    observation = Observation("format_job")
    rows = format_rows(raw, zone)
    observed = rows.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reject_reason") == "short_line", 1)).alias("short_line"),
    )
    kept = observed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    files.write_formatted_log(kept, output_path)
    keep = [c for c in raw.columns if c != "value"]
    formatted = rows.where(F.col("reject_reason").isNull()).select(*keep, "time", "url", "traffic", "ip")
    return JobResult(formatted, _outcome_counts(observation))


# --- clean: formatted log -> clean table ------------------------------------------------

def clean_job(
    formatted_lines: DataFrame,
    ranges: DataFrame,
    output_path: str,
    quarantine_path: Optional[str] = None,
    keywords=settings.CONTENT_KEYWORDS,
    prefix: str = settings.SITE_PREFIX,
    one_file_per_day: bool = True,
    replace_days_only: bool = False,
    load: Optional[str] = None,
) -> JobResult:
    """Clean formatted text lines into the day-partitioned Parquet table.

    ``formatted_lines`` has a ``value`` column of tab-separated lines and may
    carry ``file`` and ``line_no`` (see ``sources.read_log_lines``).  The IP
    ranges are validated (an overlap raises), then the table at
    ``output_path`` is overwritten with one file per day folder.  With
    ``quarantine_path`` every rejected line is also written there, with its
    origin and reason, for inspection and replay.  With ``load`` the rows are added
    under that name to a table shared with other writers (see ``sinks.shared``) and
    nothing is overwritten.  ``counts`` holds the number
    of lines per outcome (``kept``, ``no_keyword``, ``field_count`` and each
    reject reason).
    """
    origin = [c for c in ("file", "line_no") if c in formatted_lines.columns]
    parsed = parse_formatted_lines(formatted_lines.select(*origin, "value", F.col("value").alias("_line")), "_line")
    result = _clean_and_write(parsed, ranges, output_path, keywords, prefix, one_file_per_day, replace_days_only, load)
    if quarantine_path:
        outcomes = cleaning.with_outcome(parsed, keywords, prefix)
        rejected = cleaning.quarantine_rejected_lines(outcomes, origin)
        rejected.write.mode("overwrite").parquet(quarantine_path)
    return result


def _clean_and_write(parsed, ranges, output_path, keywords, prefix, one_file_per_day, replace_days_only, load=None):
    observation = Observation("clean_job")
    staged = cleaning.staged_outcomes(parsed, keywords, prefix)
    names = [settings.KEPT_OUTCOME, *settings.FILTER_OUTCOMES, *settings.REJECT_REASONS]
    metrics = [F.count(F.when(F.col("outcome") == name, 1)).alias(name) for name in names]
    observed = staged.observe(observation, *metrics)
    clean = cleaning.clean_from_staged(observed, ranges)
    if load:
        shared.add_clean_rows(clean, output_path, load)
    else:
        files.write_clean_log(clean, output_path, replace_days_only=replace_days_only, one_file_per_day=one_file_per_day)
    return JobResult(None, _outcome_counts(observation))


def raw_clean_rows(
    raw: DataFrame,
    ranges: Optional[DataFrame],
    keywords=settings.CONTENT_KEYWORDS,
    prefix: str = settings.SITE_PREFIX,
    zone: str = settings.LOCAL_ZONE,
) -> DataFrame:
    """Clean rows straight from raw lines, as formatting then cleaning would give.

    See ``raw_as_formatted``; nothing is written in between.  Without ``ranges``
    the city is NULL.
    """
    return cleaning.clean_rows(raw_as_formatted(raw, zone), ranges, keywords, prefix)


def raw_tokens(raw: DataFrame) -> DataFrame:
    """Raw lines split once at single spaces, as ``_tokens``."""
    return with_columns_once(raw.select("value"), {"_tokens": split_fields(F.col("value"), " ")})


def _token(index: int):
    return array_field(F.col("_tokens"), index)


def formatted_from_tokens(
    tokens: DataFrame, zone: str = settings.LOCAL_ZONE, keep=(), drop_short: bool = True
) -> DataFrame:
    """Formatted-log rows of tokenized raw lines with enough tokens (see ``raw_as_formatted``).

    Columns named in ``keep`` stay in front.  Without ``drop_short`` lines with too few
    tokens stay too; their fields mean nothing.
    """
    if drop_short:
        tokens = tokens.where(F.size("_tokens") >= settings.RAW_MIN_TOKENS)
    url = F.replace(_token(settings.RAW_URL_TOKEN), F.lit('"'), F.lit(""))
    line_rest = F.concat_ws("\t", url, _token(settings.RAW_TRAFFIC_TOKEN), _token(settings.RAW_IP_TOKEN))
    raw_time = F.concat(_token(settings.RAW_TIME_TOKENS[0]), F.lit(" "), _token(settings.RAW_TIME_TOKENS[1]))
    rest = with_columns_once(tokens, {"time": raw_time, "_rest": split_fields(line_rest, "\t")})
    parsed = {
        "time": normalize_log_time(F.col("time"), zone),
        "url": array_field(F.col("_rest"), 0),
        "traffic": array_field(F.col("_rest"), 1),
        "ip": array_field(F.col("_rest"), 2),
        "n_fields": F.size(F.col("_rest")) + 1,
    }
    return with_columns_once(rest.select(*keep, "time", "_rest"), parsed).drop("_rest")


def raw_as_formatted(raw: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Raw lines as parsed formatted-log rows, without writing the text in between.

    The formatted line is ``time TAB url TAB traffic TAB ip``.  The normalized
    time is always nineteen characters without a tab, so splitting that line
    gives the time followed by the split of ``url TAB traffic TAB ip``; only
    the latter is split, with empty fields at the end dropped (an empty
    address leaves three fields, a tab inside the URL shifts the fields).
    Lines with too few tokens are dropped.  Columns of ``parse_formatted_lines``.
    """
    return formatted_from_tokens(raw_tokens(raw), zone)


def raw_to_clean_job(
    raw: DataFrame,
    ranges: DataFrame,
    output_path: str,
    keywords=settings.CONTENT_KEYWORDS,
    prefix: str = settings.SITE_PREFIX,
    zone: str = settings.LOCAL_ZONE,
    one_file_per_day: bool = True,
) -> JobResult:
    """Raw lines straight into the clean table, counting lines by outcome.

    ``counts`` holds ``short_line`` and the cleaning outcomes, gathered while
    the table is written.
    """
    observation = Observation("raw_to_clean_job")
    short = F.size("_tokens") < settings.RAW_MIN_TOKENS
    tokens = raw_tokens(raw).observe(observation, F.count(F.when(short, 1)).alias("short_line"))
    parsed = formatted_from_tokens(tokens, zone)
    result = _clean_and_write(parsed, ranges, output_path, keywords, prefix, one_file_per_day, False)
    result.counts.update(_outcome_counts(observation))
    return result


def crawler_video_hits(raw: DataFrame, words=settings.CRAWLER_WORDS, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Hits per day and content id of one type from raw lines, and how many of them are crawlers'.

    A crawler's user agent (all tokens from the thirteenth on) contains one of ``words``,
    whatever the case of its ASCII letters.  Columns: ``dt, cmsId, times, crawler_times``.
    """
    agent = F.array_join(F.slice("_tokens", settings.RAW_MIN_TOKENS + 1, F.size("_tokens")), " ")
    crawler = agent.rlike("(?i)" + "|".join(re.escape(word) for word in words))
    tokens = raw_tokens(raw).where(F.size("_tokens") >= settings.RAW_MIN_TOKENS).withColumn("crawler", crawler)
    staged = cleaning.staged_outcomes(formatted_from_tokens(tokens, keep=["crawler"]))
    hits = staged.where((F.col("outcome") == settings.KEPT_OUTCOME) & (F.col(CMS_TYPE) == F.lit(kind)))
    return hits.groupBy(day_of_local_time(F.col("time")).alias("dt"), F.col(CMS_ID).alias("cmsId")).agg(
        F.count(F.lit(1)).alias("times"), F.count(F.when(F.col("crawler"), 1)).alias("crawler_times")
    )


def raw_log_daily_report(
    raw: DataFrame,
    day: str,
    kind: str = settings.REPORT_KIND,
) -> DataFrame:
    """One day's content ids ranked by hits, straight from raw lines.

    Columns: ``dt, cmsId, times, position``.
    """
    return reports.top_content(raw_clean_rows(raw, None), day, kind)


# --- reports into the catalog table -----------------------------------------------------

def catalog_report_job(
    spark: SparkSession,
    clean: DataFrame,
    day: str,
    table: str,
    location: str,
    kind: str = settings.REPORT_KIND,
) -> DataFrame:
    """Publish one day's hits per content id into the external catalog table.

    Lines ``cms_id,times,dt`` replace the folder ``location/dt=DAY``; the table
    is created if absent and the day attached if not yet attached, so running
    the job again for the same day leaves the same rows.  Returns the table.
    """
    hits = reports.daily_content_hits(clean, day, kind)
    folder = files.write_text_partition(hits, location, "dt", day, ["cmsId", "times"])
    catalog.create_report_table(spark, table, location)
    catalog.attach_day_partition(spark, table, day, folder)
    return spark.table(table)


def write_day_version(clean: DataFrame, day: str, location: str, kind: str = settings.REPORT_KIND) -> str:
    """Write one day's hits per content id to a new folder that no table reads yet; returns it."""
    hits = reports.daily_content_hits(clean, day, kind)
    return files.write_text_partition(hits, f"{location.rstrip('/')}/version={uuid.uuid4().hex}", "dt", day, ["cmsId", "times"])


def republish_day(
    spark: SparkSession,
    clean: DataFrame,
    day: str,
    table: str,
    location: str,
    kind: str = settings.REPORT_KIND,
) -> DataFrame:
    """Publish one day of the catalog report while it is being read.

    Every run writes a version of its own and then points the day's partition at it.
    Queries find the old version or the new one, never a part, and a run that was stopped
    is never read.  Old versions stay on disk for queries still reading them.  Returns
    the table.
    """
    folder = write_day_version(clean, day, location, kind)
    catalog.create_report_table(spark, table, location)
    catalog.switch_day_partition(spark, table, day, folder)
    return spark.table(table)


def publish_all_days(
    spark: SparkSession,
    clean: DataFrame,
    table: str,
    location: str,
    kind: str = settings.REPORT_KIND,
) -> DataFrame:
    """Write every day's hits per content id under ``location/dt=DAY`` and
    declare the external report table over them.

    All days are written by one job (Spark's partitioned text writer names the
    folders); the table is created if absent and its day folders are
    discovered with a partition recovery, so no day value is ever pasted into
    SQL.  Returns the table.
    """
    hits = reports.content_hits(clean, kind)
    lines = hits.select(files.comma_line(["cmsId", "times", "dt"]).alias("value"), "dt")
    lines.repartition("dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").text(location)
    catalog.create_report_table(spark, table, location)
    catalog.recover_partitions(spark, table)
    return spark.table(table)


# --- reports into the database ----------------------------------------------------------------

def video_report_rows(clean: DataFrame, day: str, kind: str = settings.REPORT_KIND) -> DataFrame:
    """Rows of the database table of daily hits for one day."""
    return reports.daily_content_hits(clean, day, kind).select("dt", F.col("cmsId").alias("cms_id"), "times")


def city_report_rows(clean: DataFrame, day: str, kind: str = settings.REPORT_KIND, n: int = settings.TOP_N_PER_CITY) -> DataFrame:
    """Rows of the database table of city rankings for one day."""
    return reports.top_content_per_city(clean, day, kind, n).select(
        "dt", F.col("cmsId").alias("cms_id"), "city", "times", "times_rank"
    )


def database_report_job(
    spark: SparkSession,
    clean: DataFrame,
    day: str,
    url: str,
    properties: Optional[dict] = None,
    video_table: str = "day_video_topn_stat",
    city_table: str = "day_city_video_topn_stat",
    kind: str = settings.REPORT_KIND,
    n: int = settings.TOP_N_PER_CITY,
) -> None:
    """Replace one day of both database report tables in one transaction.

    A failure at any point leaves the old day in both.  Errors propagate.
    """
    reports_by_table = {video_table: video_report_rows(clean, day, kind), city_table: city_report_rows(clean, day, kind, n)}
    jdbc.load_tables(spark, reports_by_table, url, [day], properties)


def backfill_daily_reports(
    spark: SparkSession,
    clean: DataFrame,
    url: str,
    properties: Optional[dict] = None,
    video_table: str = "day_video_topn_stat",
    city_table: str = "day_city_video_topn_stat",
    kind: str = settings.REPORT_KIND,
    n: int = settings.TOP_N_PER_CITY,
) -> DataFrame:
    """Compute both reports for every day of the clean table and replace those
    days in the database, as ``database_report_job`` does for one day.  A day
    without hits of ``kind`` loses its old rows.  Both tables change in one
    transaction.

    Returns the daily hit rows (``dt, cmsId, times``).
    """
    hits = reports.content_hits(clean, kind)
    city = reports.top_per_city(reports.city_content_hits(clean, kind), n).select(
        "dt", F.col("cmsId").alias("cms_id"), "city", "times", "times_rank"
    )
    days = [r["dt"] for r in clean.select("dt").distinct().collect()]
    tables = {video_table: hits.withColumnRenamed("cmsId", "cms_id"), city_table: city}
    jdbc.load_tables(spark, tables, url, days, properties)
    return hits


def expire_old_days(
    spark: SparkSession,
    first_day: str,
    clean_table: str,
    url: str,
    properties: Optional[dict] = None,
    report_tables=("day_video_topn_stat", "day_city_video_topn_stat"),
) -> None:
    """Remove all days before ``first_day`` from the clean table and the database reports.

    ``clean_table`` is a catalog table partitioned by ``dt``; dropping a partition of a
    managed table deletes its folder.  Only calendar days written ``yyyyMMdd`` expire, so
    rows with an unreadable time stay.  The database changes in one transaction.  Running
    this again changes nothing.
    """
    def expired(days: DataFrame) -> list:
        old = days.distinct().where(is_calendar_day(F.col("dt")) & (F.col("dt") < F.lit(first_day)))
        return [r["dt"] for r in old.collect()]

    stored = [jdbc.read_table(spark, url, name, properties).select("dt") for name in report_tables]
    jdbc.delete_days(spark, url, report_tables, expired(functools.reduce(DataFrame.union, stored)), properties)
    partitions = catalog.table_partitions(spark, clean_table)
    for day in expired(partitions.select(F.substring_index("partition", "dt=", -1).alias("dt"))):
        catalog.drop_day_partition(spark, clean_table, day)


# --- maintaining the clean table ------------------------------------------------------------

def replace_clean_days(new_rows: DataFrame, table_path: str, one_file_per_day: bool = True) -> None:
    """Overwrite only the day partitions present in ``new_rows``.

    Days absent from the new rows keep their folders; a present day loses all
    its old rows.  Running it again with the same rows gives the same table.
    """
    files.write_clean_log(new_rows, table_path, replace_days_only=True, one_file_per_day=one_file_per_day)


def refresh_late_days(
    spark: SparkSession,
    new_raw: DataFrame,
    ranges: DataFrame,
    clean_path: str,
    report_path: str,
    work_path: str,
    kind: str = settings.REPORT_KIND,
) -> DataFrame:
    """Add late raw lines to the clean table and recompute the days they touch.

    The touched days are first written with their old and new rows to
    ``work_path``, a folder for this delivery alone, and then put into the clean
    table.  A run that was stopped can be started again with the same folder: it
    carries on where it stopped, and lines never count twice.  The daily hit report
    (Parquet, partitioned by day) is rebuilt for exactly the touched days.
    Returns the report rows of these days.
    """
    days_path, ready, added = (f"{work_path.rstrip('/')}/{name}" for name in ("days", "ready", "added"))
    if not is_marked(spark, ready):
        new_clean = raw_clean_rows(new_raw, ranges).select(*schemas.CLEAN_COLUMNS).persist()
        try:
            days = [r["dt"] for r in new_clean.select("dt").distinct().collect()]
            old_clean = read_clean_log(spark, clean_path).where(F.col("dt").isin(*days)).select(*schemas.CLEAN_COLUMNS)
            files.write_clean_log(old_clean.union(new_clean), days_path, one_file_per_day=False)
        finally:
            new_clean.unpersist()
        mark(spark, ready)
    touched = read_clean_log(spark, days_path)
    if not is_marked(spark, added):
        replace_clean_days(touched, clean_path, one_file_per_day=False)
        mark(spark, added)
    days = [r["dt"] for r in touched.select("dt").distinct().collect()]
    touched = read_clean_log(spark, clean_path).where(F.col("dt").isin(*days))
    report = reports.content_hits(touched, kind)
    (
        report.repartition("dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(report_path)
    )
    return spark.read.schema(schemas.DAILY_HITS).parquet(report_path).where(F.col("dt").isin(*days)).select(
        "dt", "cmsId", "times"
    )


def refresh_cities(spark: SparkSession, ranges: DataFrame, clean_path: str, work_path: str) -> list:
    """Look up the city of every stored clean row in a new edition of the IP ranges.

    Only days in which a city changes are rewritten; their names are returned.  These days
    are first written in full to ``work_path``, a folder for this edition alone, and then
    put into the clean table, so a run that was stopped can be started again with the same
    folder.  Overlapping ranges raise ``OverlappingRangesError`` before any change.
    """
    days_path, ready, added = (f"{work_path.rstrip('/')}/{name}" for name in ("days", "ready", "added"))
    if not is_marked(spark, ready):
        prepared = geo.prepare_ranges(spark, ranges, work_path)
        found = geo.enrich_ip_city(read_clean_log(spark, clean_path), prepared, "ip", "_new_city")
        changed = found.where(~F.col("city").eqNullSafe(F.col("_new_city"))).select("dt").distinct()
        days = [r["dt"] for r in changed.collect()]
        rows = found.where(F.col("dt").isin(*days)).withColumn("city", F.col("_new_city"))
        files.write_clean_log(rows, days_path, one_file_per_day=False)
        mark(spark, ready)
    touched = spark.read.schema(schemas.CLEAN).parquet(days_path)
    if not is_marked(spark, added):
        replace_clean_days(touched, clean_path, one_file_per_day=False)
        mark(spark, added)
    return sorted(r["dt"] for r in touched.select("dt").distinct().collect())


def erase_address(
    spark: SparkSession,
    ip: str,
    clean_table: str,
    work_path: str,
    url: str,
    properties: Optional[dict] = None,
    video_table: str = "day_video_topn_stat",
    city_table: str = "day_city_video_topn_stat",
    kind: str = settings.REPORT_KIND,
    n: int = settings.TOP_N_PER_CITY,
) -> list:
    """Remove a client address from the clean table and correct the reports of its days.

    ``clean_table`` is a managed catalog table partitioned by ``dt``.  The remaining rows of
    the days with ``ip`` are first written to ``work_path``, a folder for this request
    alone.  The database days are replaced from them in one transaction, then the days of
    the clean table; a day without other rows is dropped.  A run that was stopped can be
    started again with the same folder and still corrects every day.  Other days stay
    untouched.  Returns the corrected days.
    """
    days_path, left_path, ready, done = (f"{work_path.rstrip('/')}/{name}" for name in ("days", "left", "ready", "done"))
    if not is_marked(spark, ready):
        clean = spark.table(clean_table).select(*schemas.CLEAN_COLUMNS)
        clean.where(F.col("ip") == F.lit(ip)).select("dt").distinct().write.mode("overwrite").parquet(days_path)
        days = [r["dt"] for r in spark.read.schema("dt string").parquet(days_path).collect()]
        others = clean.where(F.col("dt").isin(*days) & ~F.col("ip").eqNullSafe(F.lit(ip)))
        files.write_clean_log(others, left_path, one_file_per_day=False)
        mark(spark, ready)
    days = sorted(r["dt"] for r in spark.read.schema("dt string").parquet(days_path).collect())
    if days and not is_marked(spark, done):
        left = spark.read.schema(schemas.CLEAN).parquet(left_path).select(*schemas.CLEAN_COLUMNS)
        tables = {
            video_table: reports.content_hits(left, kind).withColumnRenamed("cmsId", "cms_id"),
            city_table: reports.top_per_city(reports.city_content_hits(left, kind), n).select(
                "dt", F.col("cmsId").alias("cms_id"), "city", "times", "times_rank"
            ),
        }
        jdbc.load_tables(spark, tables, url, days, properties)
        replace_clean_days(left, catalog.table_location(spark, clean_table), one_file_per_day=False)
        spark.catalog.refreshTable(clean_table)
        filled = {r["dt"] for r in left.select("dt").distinct().collect()}
        for day in days:
            if day not in filled:
                catalog.drop_day_partition(spark, clean_table, day)
        mark(spark, done)
    return days
