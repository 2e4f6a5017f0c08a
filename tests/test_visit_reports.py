"""Reports on visits and returning visitors, on small made-up tables with known results."""

import os
import uuid

from pyspark.sql import functions as F

from loglens import schemas
from loglens.operators import analytics, approx, visits
from loglens.plans import jobs

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def clean(spark, *rows):
    """Clean rows from (ip, time, type, id)."""
    day = lambda time: time[:10].replace("-", "")
    return spark.createDataFrame([("u", kind, number, 1, ip, "X", time, day(time)) for ip, time, kind, number in rows], schemas.CLEAN)


def found(df):
    return sorted(tuple(row) for row in df.collect())


def test_next_content_over_ties_reloads_hours_and_midnight(spark):
    table = clean(
        spark,
        ("a", "2024-03-01 23:50:00", "video", 5), ("a", "2024-03-01 23:50:00", "video", 3),  # same second: 3, then 5
        ("a", "2024-03-01 23:55:00", "video", 5), ("a", "2024-03-01 23:56:00", "code", 9),
        ("a", "2024-03-02 00:05:00", "video", 3),  # after midnight, still the same visit
        ("a", "2024-03-02 00:35:01", "video", 5),  # more than thirty minutes later: a new visit
        ("b", "2024-03-01 10:00:00", "video", 5), ("b", "2024-03-01 10:30:00", "video", 8),
        ("b", "not a time", "video", 1),
    )
    assert found(visits.next_content_report(table)) == [(3, 5, 1, 1), (5, 3, 1, 1), (5, 8, 1, 1)]
    assert found(visits.landing_content_report(table)) == [
        ("video", 3, 1, 0, 0.0), ("video", 5, 2, 1, 0.5)
    ]


def test_retention_counts_calendar_days_only(spark):
    table = clean(
        spark,
        ("a", "2024-02-28 10:00:00", "video", 1), ("a", "2024-02-28 11:00:00", "code", 1), ("a", "2024-03-01 10:00:00", "code", 1),
        ("b", "2024-02-28 10:00:00", "", 0), ("c", "2024-03-01 10:00:00", "video", 1),
        ("c", "1970-01-01 08:00:00", "video", 1), ("d", "not-a-date", "video", 1), ("e", "2024-02-30 10:00:00", "video", 1),
    )
    assert found(analytics.visitor_retention(table)) == [
        ("20240228", 0, 2, 1.0), ("20240228", 2, 1, 0.5), ("20240301", 0, 1, 1.0)
    ]


def test_hosts_of_every_kind(spark):
    urls = [
        "https://m.example.com/video/7?from=x", "http://a/video/+7/8", "/video/7#top", "//video/7", "http://a/video/7x",
        "http://a/Video/7", "http://a/video/99999999999999999999", "http://a?/video/7", "ftp://a/video/7", "http://a/video/null",
    ]
    lines = spark.createDataFrame([("2024-03-01 10:00:00", url, "5", "ip", 4) for url in urls],
                                  "time string, url string, traffic string, ip string, n_fields int")
    assert found(analytics.any_host_hits(lines)) == [
        ("20240301", "", 7, 1), ("20240301", "a", 7, 1), ("20240301", "m.example.com", 7, 1)
    ]


def test_crawlers_by_user_agent(spark):
    line = '192.0.2.1 - - [01/Mar/2024:10:00:00 +0800] "GET / HTTP/1.1" 200 5 "h" "http://www.example.com/video/7"'
    raw = spark.createDataFrame([(line + agent,) for agent in (' "Some Browser"', ' "New GoogleBot/2 x"', ' "a web-SPIDER"', "")], "value string")
    assert found(jobs.crawler_video_hits(raw)) == [("20240301", 7, 4, 2)]


def test_sketches_estimate_any_span_in_any_order(spark):
    ids = spark.range(60_000).select(
        F.lit("u").alias("url"), F.lit("video").alias("cmsType"), (F.col("id") % 2).alias("cmsId"), F.col("id").alias("traffic"),
        (F.col("id") % 9_000).cast("string").alias("ip"), F.lit("X").alias("city"), F.lit("t").alias("time"),
        F.concat(F.lit("202403"), F.lpad((F.col("id") % 9 + 1).cast("string"), 2, "0")).alias("dt"),
    )
    exact = {}
    for last in range(1, 10):
        span = ids.where(F.col("dt").between(f"202403{max(1, last - 6):02}", f"202403{last:02}"))
        for row in span.groupBy("cmsId").agg(F.count("*").alias("hits"), F.count_distinct("ip").alias("ips")).collect():
            exact[f"202403{last:02}", row["cmsId"]] = (row["hits"], row["ips"])
    once = found(approx.visitors_over_days(approx.daily_visitor_sketches(ids)))
    assert {row[:2]: row[2] for row in once} == {key: hits for key, (hits, _) in exact.items()}
    assert all(abs(row[3] / exact[row[:2]][1] - 1) < 0.1 for row in once)
    days = [approx.daily_visitor_sketches(ids.where(F.col("dt") == f"2024030{day}").orderBy(F.rand(day))) for day in range(1, 10)]
    stored = days[0]
    for day in days[1:]:
        stored = stored.union(day)
    assert found(approx.visitors_over_days(stored)) == once


def test_readers_see_whole_versions_of_a_day(spark, tmp_folder):
    table, location = f"report_{uuid.uuid4().hex[:8]}", os.path.join(tmp_folder, "report")
    old, new = (clean(spark, *[("a", "2024-03-01 10:00:00", "video", i) for i in range(n)]) for n in (2, 5))
    jobs.republish_day(spark, old, "20240301", table, location)
    reader = spark.table(table)
    jobs.write_day_version(new, "20240301", location)
    assert reader.count() == spark.table(table).count() == 2
    jobs.republish_day(spark, new, "20240301", table, location)
    assert spark.table(table).count() == 5
