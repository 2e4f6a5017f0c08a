"""End-to-end jobs: what they write, what they count, and reruns."""

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loglens import schemas
from loglens.operators import reports
from loglens.plans import from_tables, jobs
from loglens.sources.logs import load_table, read_clean_log, read_log_lines
from tests.compare import data_dir

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_format_job_writes_and_counts(spark, folder, tmp_folder):
    raw = load_table(spark, folder, "access_raw")
    out = os.path.join(tmp_folder, "formatted")
    result = jobs.format_job(raw, out)
    short = from_tables.extract_access_fields(spark, folder).where(F.col("reject_reason") == "short_line").count()
    assert result.counts["lines"] == raw.count()
    assert result.counts.get("short_line", 0) == short
    written = spark.read.text(out)
    expected = result.rows.select(F.concat_ws("\t", "time", "url", "traffic", "ip").alias("value"))
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    with pytest.raises(AnalysisException):
        jobs.format_job(raw, out)


def test_clean_job_counts_and_quarantine(spark, folder, tmp_folder):
    tsv = load_table(spark, folder, "access_tsv").select("file", "line_no", "value")
    ranges = load_table(spark, folder, "ip_ranges")
    out, quarantine = os.path.join(tmp_folder, "clean"), os.path.join(tmp_folder, "quarantine")
    result = jobs.clean_job(tsv, ranges, out, quarantine_path=quarantine)
    summary = {r["outcome"]: r["lines"] for r in from_tables.reject_summary(spark, folder).collect()}
    assert result.counts == summary
    clean = read_clean_log(spark, out)
    expected = from_tables.clean_rows(spark, folder)
    assert clean.exceptAll(expected).count() == 0 and expected.exceptAll(clean).count() == 0
    held = spark.read.parquet(quarantine)
    expected_q = from_tables.quarantine_rejected_lines(spark, folder)
    assert held.exceptAll(expected_q).count() == 0 and expected_q.exceptAll(held).count() == 0


def test_raw_to_clean_job_counts(spark, folder, tmp_folder):
    raw = load_table(spark, folder, "access_raw")
    ranges = load_table(spark, folder, "ip_ranges")
    result = jobs.raw_to_clean_job(raw, ranges, os.path.join(tmp_folder, "clean"))
    kept = read_clean_log(spark, os.path.join(tmp_folder, "clean")).count()
    assert result.counts.get("kept", 0) == kept
    assert sum(result.counts.values()) == raw.count()


def test_refresh_late_days_touches_only_new_days(spark, tmp_folder, monkeypatch):
    # Made-up raw lines: two days logged on time, then a late file with a line of the first day.
    def line(day, vid):
        return f'192.0.2.1 - - [{day}/Mar/2024:10:00:00 +0800] "GET / HTTP/1.1" 200 5 "h" "http://www.example.com/video/{vid}" "a"'

    old = spark.createDataFrame([(line("01", 1),), (line("02", 2),), (line("02", 2),)], "value string")
    late = spark.createDataFrame([(line("01", 1),), (line("01", 3),)], "value string")
    ranges = spark.createDataFrame([], "ip_start long, ip_end long, city string")
    clean_path, report_path = os.path.join(tmp_folder, "clean"), os.path.join(tmp_folder, "report")
    jobs.raw_clean_rows(old, ranges).write.partitionBy("dt").parquet(clean_path)
    reports.content_hits(read_clean_log(spark, clean_path)).write.partitionBy("dt").parquet(report_path)
    work_path = os.path.join(tmp_folder, "late")

    def refresh():
        return sorted(tuple(r) for r in jobs.refresh_late_days(spark, late, ranges, clean_path, report_path, work_path).collect())

    # The first run stops once the clean table has the late lines, before it says so.
    with monkeypatch.context() as patch:
        mark = jobs.mark

        def stop(spark, path):
            if path.endswith("added"):
                raise OSError("stopped")
            mark(spark, path)

        patch.setattr(jobs, "mark", stop)
        with pytest.raises(OSError, match="stopped"):
            refresh()
    for _ in range(2):
        assert refresh() == [("20240301", 1, 2), ("20240301", 3, 1)]
    assert read_clean_log(spark, clean_path).count() == 5
    report = spark.read.schema(schemas.DAILY_HITS).parquet(report_path)
    assert sorted(tuple(r) for r in report.select("dt", "cmsId", "times").collect()) == [
        ("20240301", 1, 2), ("20240301", 3, 1), ("20240302", 2, 2)
    ]


def test_incremental_lines_with_origin(spark, folder, tmp_folder):
    tsv = load_table(spark, folder, "access_tsv")
    files = sorted(r["file"] for r in tsv.select("file").distinct().collect())[:5]
    for name in files:
        path = os.path.join(tmp_folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        rows = tsv.where(F.col("file") == name).orderBy("line_no").collect()
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(r["value"] + "\n" for r in rows))
    got = read_log_lines(spark, tmp_folder, line_numbers=True)
    expected = tsv.where(F.col("file").isin(*files)).select("file", "value", "line_no")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
