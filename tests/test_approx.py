"""Approximate statistics against exact answers computed by brute force."""

import math

import pytest
from pyspark.sql import functions as F

from loglens.operators import analytics, approx
from loglens.sources.logs import load_table
from tests.compare import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean(request, spark):
    return load_table(spark, data_dir(request.param), "access_clean")


def test_unique_visitors_within_ten_percent(clean):
    est = approx.approx_unique_visitors(clean)
    exact = analytics.daily_unique_visitors(clean)
    joined = est.join(exact, ["dt", "cmsId"], "full").collect()
    assert all(r["hits"] is not None and r["visitors"] is not None for r in joined)
    close = sum(1 for r in joined if abs(r["visitors_est"] - r["visitors"]) <= 0.10 * r["visitors"])
    assert close >= 0.95 * len(joined)
    assert all(r["visitors_est"] >= 1 for r in joined)


def test_percentiles_within_one_percent_of_rank(clean):
    rows = approx.approx_traffic_percentiles(clean).collect()
    values = {}
    for r in clean.select("dt", "cmsType", "traffic").collect():
        values.setdefault((r["dt"], r["cmsType"]), []).append(r["traffic"])
    for r in rows:
        group = sorted(values[(r["dt"], r["cmsType"])])
        n = len(group)
        assert r["rows"] == n
        assert r["p50"] <= r["p95"] <= r["p99"]
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks, (r, q)
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 0) + 1e-9 or n == 1


def test_heavy_hitters(clean):
    videos = clean.where(F.col("cmsType") == "video")
    total = videos.count()
    exact = {r["cmsId"]: r["n"] for r in videos.groupBy("cmsId").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["cmsId"]: r["est_times"] for r in approx.approx_top_content(clean).collect()}
    for cms_id, n in exact.items():
        if n >= 0.01 * total:
            assert cms_id in got
        if n < 0.005 * total:
            assert cms_id not in got
    for cms_id, est in got.items():
        assert abs(est - exact[cms_id]) <= 0.02 * exact[cms_id]
