"""Queries over a folder of Parquet tables, one function per query.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``access_raw``, ``access_tsv``, ``access_clean``, ``ip_ranges``,
``day_video_topn_stat``, ``day_city_video_topn_stat``, ``people_lines``, each
stored as ``<name>.parquet``) and returns the query's DataFrame without acting
on it.  They are thin: the work is in ``loglens.operators``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions.timefmt import normalize_log_time as _norm
from loglens.operators import analytics, approx, audiences, cleaning, delivery, geo, reports, visits
from loglens.plans import jobs
from loglens.operators.fields import extract_access_fields as _extract
from loglens.operators.fields import formatted_rows
from loglens.operators.sql import query_access_logs as _sql_daily_hits
from loglens.sources.logs import load_table, parse_delimited, parse_formatted_lines

REPORT_DAY = "20240310"


def _raw(spark, folder):
    return load_table(spark, folder, "access_raw")


def _formatted(spark, folder):
    return parse_formatted_lines(load_table(spark, folder, "access_tsv").select("file", "line_no", "value"))


def _clean(spark, folder):
    return load_table(spark, folder, "access_clean").select(*schemas.CLEAN_COLUMNS)


def _ranges(spark, folder):
    return load_table(spark, folder, "ip_ranges")


def _both_filters(spark, folder):
    return cleaning.filter_field_count(cleaning.filter_content_urls(_formatted(spark, folder)))


# --- raw log -----------------------------------------------------------------

def extract_access_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Address, time, bytes and URL by token position, or ``short_line``."""
    return _extract(_raw(spark, folder).select("file", "line_no", "value"))


def normalize_log_time(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bracketed time and its local wall-clock text, per line with enough tokens."""
    fields = _extract(_raw(spark, folder).select("file", "line_no", "value"))
    fields = fields.where(F.col("reject_reason").isNull())
    return fields.select("file", "line_no", F.col("time").alias("raw_time"), _norm(F.col("time")).alias("log_time"))


def formatted_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the format job writes: local time, URL, bytes and address."""
    return formatted_rows(_raw(spark, folder).select("file", "line_no", "value"))


def raw_log_daily_report(spark: SparkSession, folder: str, day: str = REPORT_DAY, kind: str = "video") -> DataFrame:
    """One day's videos ranked by hits straight from raw lines (format, clean, count)."""
    return jobs.raw_log_daily_report(_raw(spark, folder).select("value"), day, kind)


def crawler_video_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Video hits per day from raw lines, and how many of them are crawlers'."""
    return jobs.crawler_video_hits(_raw(spark, folder))


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per day that sit in a later hourly file than their own time."""
    return delivery.late_line_report(_raw(spark, folder))


def daily_status_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines per day and response status, with their share of the day."""
    return delivery.daily_status_codes(_raw(spark, folder))


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines delivered more than once."""
    return delivery.redelivered_lines(_raw(spark, folder))


def referrer_host_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines per day by the host of their page-URL field."""
    return delivery.referrer_host_hits(_raw(spark, folder))


# --- formatted log and cleaning ---------------------------------------------------

def read_formatted_log(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted lines split into fields, with the field count."""
    return _formatted(spark, folder)


def filter_content_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted lines whose URL names site content."""
    return cleaning.filter_content_urls(_formatted(spark, folder))


def filter_field_count(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted lines with exactly four fields."""
    return cleaning.filter_field_count(_formatted(spark, folder))


def classify_content(spark: SparkSession, folder: str) -> DataFrame:
    """Content type and id of each filtered line, or its URL reject reason."""
    classified = cleaning.classify_content(_both_filters(spark, folder))
    return classified.select("file", "line_no", "url", "cmsType", "cmsId", "reject_reason")


def derive_day(spark: SparkSession, folder: str) -> DataFrame:
    """Day partition value of each filtered line, or ``short_time``."""
    return cleaning.derive_day(_both_filters(spark, folder)).select("file", "line_no", "time", "dt", "reject_reason")


def type_access_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clean row or first reject reason of each filtered line."""
    return cleaning.type_access_records(_both_filters(spark, folder), _ranges(spark, folder))


def drop_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows of the formatted log."""
    return cleaning.drop_rejected(type_access_records(spark, folder))


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows of the formatted log, filtered before the range lookup."""
    return cleaning.clean_rows(_formatted(spark, folder), _ranges(spark, folder))


def _outcomes(spark, folder):
    tsv = load_table(spark, folder, "access_tsv").select("file", "line_no", "value")
    parsed = parse_formatted_lines(tsv.withColumn("_line", F.col("value")), "_line")
    return cleaning.with_outcome(parsed)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted lines per cleaning outcome."""
    return cleaning.reject_summary(_outcomes(spark, folder))


def line_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines against kept, filtered and rejected."""
    return cleaning.line_accounting(_outcomes(spark, folder))


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected formatted lines with reason and origin."""
    return cleaning.quarantine_rejected_lines(_outcomes(spark, folder))


def any_host_video_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Video hits per day and host, mobile and https pages included."""
    return analytics.any_host_hits(_formatted(spark, folder))


# --- IP ranges -------------------------------------------------------------------

def ip_range_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the IP range dimension, one row per range and issue."""
    return geo.ip_range_issues(_ranges(spark, folder))


def enrich_ip_city(spark: SparkSession, folder: str) -> DataFrame:
    """Region of each clean row's address from the IP ranges."""
    enriched = geo.enrich_ip_city(_clean(spark, folder), _ranges(spark, folder), "ip", "region")
    return enriched.select("url", "ip", "time", "region")


# --- reports on one day ------------------------------------------------------------

def select_day_and_type(spark: SparkSession, folder: str, day: str = REPORT_DAY, kind: str = "video") -> DataFrame:
    """One day's rows of one content type."""
    return reports.select_day_and_type(_clean(spark, folder), day, kind)


def daily_content_hits(spark: SparkSession, folder: str, day: str = REPORT_DAY, kind: str = "video") -> DataFrame:
    """One day's hits per content id."""
    return reports.daily_content_hits(_clean(spark, folder), day, kind)


def daily_city_hits(spark: SparkSession, folder: str, day: str = REPORT_DAY, kind: str = "video") -> DataFrame:
    """One day's hits per city and content id."""
    return reports.daily_city_hits(_clean(spark, folder), day, kind)


def rank_within_city(spark: SparkSession, folder: str, day: str = REPORT_DAY, kind: str = "video") -> DataFrame:
    """One day's content ids ranked by hits within each city."""
    ranked = reports.rank_within_city(reports.daily_city_hits(_clean(spark, folder), day, kind))
    return ranked.select("dt", "city", "cmsId", "times", "times_rank")


def top_content(spark: SparkSession, folder: str, day: str = REPORT_DAY, kind: str = "video", n=None) -> DataFrame:
    """One day's content ids by hits with positions."""
    return reports.top_content(_clean(spark, folder), day, kind, n)


def top_content_per_city(spark: SparkSession, folder: str, day: str = REPORT_DAY, kind: str = "video", n: int = 5) -> DataFrame:
    """Each city's top content ids of one day, ties kept."""
    return reports.top_content_per_city(_clean(spark, folder), day, kind, n)


def city_rank_changes(spark: SparkSession, folder: str, day: str = REPORT_DAY, kind: str = "video") -> DataFrame:
    """Videos entering, staying in or leaving each city's top five since the day before."""
    return reports.city_rank_changes(_clean(spark, folder), day, kind)


def query_access_logs(spark: SparkSession, folder: str, day: str = REPORT_DAY) -> DataFrame:
    """One day's hits per content id through SQL with a bound day."""
    return _sql_daily_hits(spark, _clean(spark, folder), day)


def backfill_daily_reports(spark: SparkSession, folder: str, kind: str = "video") -> DataFrame:
    """Hits per content id for every day in the clean table."""
    return reports.content_hits(_clean(spark, folder), kind)


def backfill_city_rankings(spark: SparkSession, folder: str, kind: str = "video", n: int = 5) -> DataFrame:
    """Each city's top content ids for every day in the clean table, ties kept."""
    city_hits = reports.city_content_hits(_clean(spark, folder), kind)
    return reports.top_per_city(city_hits, n).select("dt", "city", "cmsId", "times", "times_rank")


# --- analytics --------------------------------------------------------------------------

def daily_hits_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and distinct ids per day and type."""
    return analytics.daily_hits_by_type(_clean(spark, folder))


def city_daily_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Video hits and distinct videos per day and city."""
    return analytics.city_daily_hits(_clean(spark, folder))


def daily_traffic_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, hits and largest response per day and type."""
    return analytics.daily_traffic_bytes(_clean(spark, folder))


def daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and distinct addresses per day and video."""
    return analytics.daily_unique_visitors(_clean(spark, folder))


def hot_ip_report(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Busiest addresses per day, ties kept."""
    return analytics.hot_ip_report(_clean(spark, folder), n)


def hourly_content_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per day, hour and type."""
    return analytics.hourly_content_hits(_clean(spark, folder))


def sessionize_ip_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each address split at thirty minutes of silence."""
    return visits.sessionize_ip_visits(_clean(spark, folder))


def next_video_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which video visitors open right after which."""
    return visits.next_content_report(_clean(spark, folder))


def landing_content_report(spark: SparkSession, folder: str) -> DataFrame:
    """On which content visits begin, and how many end there."""
    return visits.landing_content_report(_clean(spark, folder))


def related_videos(spark: SparkSession, folder: str) -> DataFrame:
    """For each video, those that share most of its audience."""
    return audiences.related_content(_clean(spark, folder))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many addresses come back so many days after their first."""
    return analytics.visitor_retention(_clean(spark, folder))


def top_content_all_days(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top videos over all days, ties kept."""
    return analytics.top_content_all_days(_clean(spark, folder), n)


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh daily video hits against the stored daily report."""
    stored = load_table(spark, folder, "day_video_topn_stat")
    return analytics.report_reconciliation(_clean(spark, folder), stored)


def mobile_type_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the types cut from mobile-host URLs."""
    return analytics.mobile_type_hits(_clean(spark, folder))


def unknown_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a usable city, per day."""
    return analytics.unknown_city_report(_clean(spark, folder))


def day_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, ids and time range per day."""
    return analytics.day_partition_inventory(_clean(spark, folder))


def repeated_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows occurring more than once."""
    return analytics.repeated_clean_rows(_clean(spark, folder))


def video_hits_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares daily trend per video over the logged fortnight."""
    return analytics.video_hits_trend(_clean(spark, folder))


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses per day and video."""
    return approx.approx_unique_visitors(_clean(spark, folder))


def approx_traffic_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate traffic percentiles per day and type."""
    return approx.approx_traffic_percentiles(_clean(spark, folder))


def approx_top_content(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter videos with estimated counts."""
    return approx.approx_top_content(_clean(spark, folder))


# --- delimited text ------------------------------------------------------------------

def read_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """``name,age`` lines as two text columns."""
    return parse_delimited(load_table(spark, folder, "people_lines").select("value"))
