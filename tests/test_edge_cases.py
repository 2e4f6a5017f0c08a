"""Edge cases of parsing, classification, range lookup and ranking, on rows
built in the tests.  All addresses, URLs and names are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.functions.timefmt import normalize_log_time
from loglens.operators import cleaning, reports
from loglens.sources.logs import parse_delimited, parse_formatted_lines

P = "http://www.example.com/"

URL_CASES = [
    (P + "video/42", "kept", "video", 42),
    (P + "video/42/0", "kept", "video", 42),
    (P + "video/42/?t=1", "kept", "video", 42),
    (P + "code/007", "kept", "code", 7),
    (P + "video/", "kept", "", 0),
    (P + "article", "kept", "", 0),
    (P + "u/9/articles", "kept", "u", 9),
    (P + "learn/5?from=video", "kept", "learn", 5),
    ("http://m.example.com/video/42", "kept", "ideo", 42),
    ("http://example.org/go?to=http://www.example.com/video/8", "kept", "video", 8),
    ("https://www.example.com/video/42", "bad_id", None, None),
    (P + "article/publish", "bad_id", None, None),
    (P + "video/42#top", "bad_id", None, None),
    (P + "video//42", "bad_id", None, None),
    (P + "video/9223372036854775808", "bad_id", None, None),
    (P + "video/+42", "kept", "video", 42),
    (P + "video/ 42", "bad_id", None, None),
    ("/video/42", "short_url", None, None),
    (P + "video/42?from=null", "null_in_url", None, None),
    (P + "VIDEO/42", "no_keyword", None, None),
    ("-", "no_keyword", None, None),
]


def _formatted(spark, rows):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "line_no long, value string")
    return parse_formatted_lines(lines)


@pytest.mark.parametrize("url,outcome,cms_type,cms_id", URL_CASES)
def test_url_outcomes(spark, url, outcome, cms_type, cms_id):
    parsed = _formatted(spark, [f"2024-01-10 00:01:02\t{url}\t100\t192.0.2.1"])
    got = cleaning.with_outcome(parsed).select("outcome").first()["outcome"]
    assert got == outcome
    if outcome == "kept":
        ranges = spark.createDataFrame([], "ip_start long, ip_end long, city string")
        row = cleaning.clean_rows(parsed, ranges).first()
        assert (row["cmsType"], row["cmsId"]) == (cms_type, cms_id)


TIME_CASES = [
    ("[10/Jan/2024:00:01:02 +0800]", "2024-01-10 00:01:02"),
    ("[09/Jan/2024:16:00:00 +0000]", "2024-01-10 00:00:00"),
    ("[1/Jan/2024:00:01:02 +0800]", "2024-01-01 00:01:02"),
    ("[10/Mar/2024:02:30:00 +0800]", "2024-03-10 02:30:00"),
    ("10/Jan/2024:00:01:02 +0800]", "2024-01-10 00:01:02"),
    ("[10/Jan/2024:00:01:02 +0800", "1970-01-01 08:00:00"),
    ("[not a time]", "1970-01-01 08:00:00"),
    ("[31/Feb/2024:00:01:02 +0800]", "1970-01-01 08:00:00"),
    ("[10/jan/2024:00:01:02 +0800]", "1970-01-01 08:00:00"),
    ("[-]", "1970-01-01 08:00:00"),
    ("[10/Jan/2024:00:01:02 -0500]", "2024-01-10 13:01:02"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_log_time_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(TIME_CASES, "raw string, expected string")
        rows = df.select("expected", normalize_log_time(F.col("raw")).alias("got")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r["got"] for r in rows] == [r["expected"] for r in rows]


LINE_CASES = [
    ("2024-01-10 00:01:02", 1, "no_keyword"),
    ("2024-01-10 00:01:02 " + P + "video/1 5 192.0.2.1", 1, "no_keyword"),
    ("2024-01-10 00:01:02\t" + P + "video/1\t5", 3, "field_count"),
    ("2024-01-10 00:01:02\t" + P + "video/1\t5\t192.0.2.1\textra", 5, "field_count"),
    ("2024-01-10 00:01:02\t" + P + "video/1\t5\t", 3, "field_count"),
    ("2024-01-10 00:01:02\t" + P + "video/1\t5\t192.0.2.1\t", 4, "kept"),
    ("2024-01-10 00:01:02\t" + P + "video/1\t-\t192.0.2.1", 4, "bad_traffic"),
    ("2024-01-10 00:01:02\t" + P + "video/1\t1.5\t192.0.2.1", 4, "bad_traffic"),
    ("2024-01-10 00:01:02\t" + P + "video/1\t 5\t192.0.2.1", 4, "bad_traffic"),
    ("2024-01\t" + P + "video/1\t5\t192.0.2.1", 4, "short_time"),
    ("not-a-date\t" + P + "video/1\t5\t192.0.2.1", 4, "kept"),
    ("", 1, "no_keyword"),
    ("\t\t", 0, "no_keyword"),
]


@pytest.mark.parametrize("line,fields,outcome", LINE_CASES)
def test_formatted_line_structure(spark, line, fields, outcome):
    parsed = _formatted(spark, [line])
    row = cleaning.with_outcome(parsed).first()
    assert (row["n_fields"], row["outcome"]) == (fields, outcome)


def test_not_a_date_day(spark):
    parsed = _formatted(spark, ["not-a-date\t" + P + "video/1\t5\t192.0.2.1"])
    ranges = spark.createDataFrame([], "ip_start long, ip_end long, city string")
    assert cleaning.clean_rows(parsed, ranges).first()["dt"] == "notadate"


def _ranges(spark):
    return spark.createDataFrame(
        [(3221225984, 3221226111, "Alpha"), (3323068416, 3323199487, "Beta")],
        "ip_start long, ip_end long, city string",
    )


IP_CASES = [
    ("192.0.2.0", "Alpha"),
    ("192.0.2.127", "Alpha"),
    ("192.0.2.128", "unknown"),
    ("198.19.0.1", "Beta"),
    ("192.0.1.256", "unknown"),
    ("2001:db8::1", "unknown"),
    ("192.0.2.1.5", "unknown"),
    ("", "unknown"),
    (None, "unknown"),
]


RANK_CASES = [
    ([9, 8, 7, 6, 5, 4], [1, 2, 3, 4, 5, 6], 5),
    ([9, 8, 7, 6, 5, 5, 4], [1, 2, 3, 4, 5, 5, 7], 6),
    ([3, 3, 3, 3, 3, 2], [1, 1, 1, 1, 1, 6], 5),
    ([2, 1], [1, 2], 2),
]


@pytest.mark.parametrize("hits,ranks,kept", RANK_CASES)
def test_city_ranking_ties(spark, hits, ranks, kept):
    rows = [("20240110", "Alpha", i, h) for i, h in enumerate(hits)] + [("20240110", None, 99, 1)]
    city_hits = spark.createDataFrame(rows, "dt string, city string, cmsId long, times long")
    ranked = reports.rank_within_city(city_hits).where(F.col("city") == "Alpha").orderBy("cmsId").collect()
    assert [r["times_rank"] for r in ranked] == ranks
    top = reports.top_per_city(city_hits, 5)
    assert top.where(F.col("city") == "Alpha").count() == kept
    assert top.where(F.col("city").isNull()).count() == 1


def test_delimited_lines(spark):
    # Made-up names and ages.
    lines = spark.createDataFrame(
        [("Ann, 23",), ("Bob",), ("Cy,",), ("Di ,\t40 ,x",), ("",), ("Émile, about 40",), (",5",), (",,",)],
        "value string",
    )
    rows = [(r["name"], r["age"]) for r in parse_delimited(lines).collect()]
    assert rows == [("Ann", "23"), ("Bob", None), ("Cy", None), ("Di ", "40"), ("Émile", "about 40"), ("", "5"), ("", None)]


def test_city_rank_changes(spark):
    # Made-up clean rows: two days, a NULL city, a tie at the cut on the day.
    def rows(day, city, hits):
        return [("u", "video", vid, 1, "192.0.2.1", city, "t", day) for vid, n in hits for _ in range(n)]

    data = (
        rows("20240309", "Alpha", [(1, 5), (2, 4)])
        + rows("20240310", "Alpha", [(1, 3), (3, 9), (4, 1), (5, 1), (6, 1), (7, 1), (8, 1)])
        + rows("20240309", None, [(9, 1)])
    )
    clean = spark.createDataFrame(data, "url string, cmsType string, cmsId long, traffic long, ip string, city string, time string, dt string")
    got = {(r["city"], r["cmsId"]): (r["times_rank"], r["prev_rank"], r["change"]) for r in reports.city_rank_changes(clean, "20240310").collect()}
    assert got[("Alpha", 3)] == (1, None, "entered")
    assert got[("Alpha", 1)] == (2, 1, "stayed")
    assert got[("Alpha", 2)] == (None, 2, "left")
    assert all(got[("Alpha", v)] == (3, None, "entered") for v in (4, 5, 6, 7, 8))
    assert got[(None, 9)] == (None, 1, "left")
    assert len(got) == 9


def test_any_host_classification(spark):
    from loglens.functions.urls import CMS_ID, CMS_TYPE, SHORT_URL, with_url_class

    urls = ["https://m.example.com/video/7?x=1", "http://www.example.com/code/3", "video/9"]
    rows = with_url_class(spark.createDataFrame([(u,) for u in urls], "url string"), prefix=None).collect()
    assert [(r[CMS_TYPE], r[CMS_ID]) for r in rows[:2]] == [("video", 7), ("code", 3)]
    assert [r[SHORT_URL] for r in rows] == [False, False, True]


def test_positions_run_on_across_blocks_of_ids(spark):
    ids = [None, -70_000, -1, 0, 5, 65_535, 65_536, 200_000, 1 << 40]
    rows = [("20240301", i, times) for i in ids for times in ([7] if i == 5 else [2])] + [("20240301", 9, 1)]
    hits = spark.createDataFrame(rows, "dt string, cmsId long, times long")
    found = [(r["cmsId"], r["position"]) for r in reports.order_by_hits(hits).collect()]
    assert found == [(i, n) for n, i in enumerate([5, None, -70_000, -1, 0, 65_535, 65_536, 200_000, 1 << 40, 9], 1)]


def test_visits_run_on_across_midnights(spark):
    from loglens.operators.visits import sessionize_ip_visits

    # Made-up requests: one address active every 1,800 seconds for three days, then silent one second longer;
    # another with a visit over one midnight and a later one on the same day.
    first = dt.datetime(2024, 1, 10, 12, 0, 0)
    steady = [first + dt.timedelta(seconds=1800 * i) for i in range(145)]
    times = [("192.0.2.1", t) for t in [*steady, steady[-1] + dt.timedelta(seconds=1801)]]
    times += [("192.0.2.2", dt.datetime(2024, 1, d, h, m)) for d, h, m in [(10, 23, 50), (11, 0, 10), (11, 9, 0), (13, 0, 0)]]
    clean = spark.createDataFrame([(ip, str(t), "video", 1) for ip, t in times], "ip string, time string, cmsType string, cmsId long")
    found = sorted(tuple(r) for r in sessionize_ip_visits(clean).collect())
    assert found == [
        ("192.0.2.1", "2024-01-10 12:00:00", "2024-01-13 12:00:00", 145, 1),
        ("192.0.2.1", "2024-01-13 12:30:01", "2024-01-13 12:30:01", 1, 1),
        ("192.0.2.2", "2024-01-10 23:50:00", "2024-01-11 00:10:00", 2, 1),
        ("192.0.2.2", "2024-01-11 09:00:00", "2024-01-11 09:00:00", 1, 1),
        ("192.0.2.2", "2024-01-13 00:00:00", "2024-01-13 00:00:00", 1, 1),
    ]
