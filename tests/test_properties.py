"""Laws the outputs obey whatever the data."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import analytics, reports
from loglens.plans import from_tables, jobs
from loglens.sources.logs import load_table
from tests.compare import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_every_line_has_one_outcome(spark, folder):
    accounting = from_tables.line_accounting(spark, folder)
    assert accounting.where(F.col("lines") != F.col("kept") + F.col("filtered") + F.col("rejected")).count() == 0
    summary = {r["outcome"]: r["lines"] for r in from_tables.reject_summary(spark, folder).collect()}
    assert sum(summary.values()) == load_table(spark, folder, "access_tsv").count()
    assert summary.get("kept", 0) == from_tables.clean_rows(spark, folder).count()
    assert summary.get("kept", 0) + from_tables.quarantine_rejected_lines(spark, folder).count() == (
        from_tables.filter_field_count(spark, folder).where(F.col("url").rlike("code|article|video")).count()
    )


def test_enrichment_keeps_every_row(spark, folder):
    clean = load_table(spark, folder, "access_clean")
    assert from_tables.enrich_ip_city(spark, folder).count() == clean.count()


def test_city_hits_sum_to_daily_hits(spark, folder):
    clean = load_table(spark, folder, "access_clean")
    for day in ("20240310", "20240303"):
        by_city = reports.daily_city_hits(clean, day).groupBy("cmsId").agg(F.sum("times").alias("t"))
        daily = reports.daily_content_hits(clean, day).select("cmsId", F.col("times").alias("t"))
        assert by_city.exceptAll(daily).count() == 0 and daily.exceptAll(by_city).count() == 0
    per_city = analytics.city_daily_hits(clean).groupBy("dt").agg(F.sum("hits").alias("n"))
    videos = clean.where(F.col("cmsType") == "video").groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    assert per_city.exceptAll(videos).count() == 0


def test_backfill_day_equals_daily_report(spark, folder):
    clean = load_table(spark, folder, "access_clean")
    backfill = reports.content_hits(clean)
    for day in ("20240310", "19700101", "notadate"):
        one = backfill.where(F.col("dt") == day)
        daily = reports.daily_content_hits(clean, day)
        assert one.exceptAll(daily).count() == 0 and daily.exceptAll(one).count() == 0


def test_session_zone_changes_nothing(spark, folder):
    raw = load_table(spark, folder, "access_raw")
    ranges = load_table(spark, folder, "ip_ranges")
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in jobs.raw_clean_rows(raw, ranges).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]


def test_kept_rows_have_no_reason_and_rejected_rows_no_data(spark, folder):
    typed = from_tables.type_access_records(spark, folder)
    bad = typed.where(F.col("reject_reason").isNotNull() & F.coalesce(F.col("url"), F.col("dt")).isNotNull())
    assert bad.count() == 0
    assert typed.where(F.col("reject_reason").isNull() & F.col("dt").isNull()).count() == 0
