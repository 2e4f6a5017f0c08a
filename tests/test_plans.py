"""The physical plans are the ones intended: pruning, pushdown, broadcast
lookups, group limits and no Python evaluation."""

import contextlib
import io

import pytest

from loglens.plans import from_tables, jobs
from loglens.operators import reports
from loglens.sources.logs import load_table, read_clean_log
from tests.compare import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_day_filter_prunes_partitions(spark, folder, tmp_folder):
    path = f"{tmp_folder}/clean"
    load_table(spark, folder, "access_clean").write.partitionBy("dt").parquet(path)
    text = plan(reports.select_day_and_type(read_clean_log(spark, path), "20240310"))
    assert "PartitionFilters: [isnotnull(dt" in text and "(dt#" in text and "= 20240310)" in text
    assert "PushedFilters: [IsNotNull(cmsType), EqualTo(cmsType,video)]" in text


def test_report_reads_only_needed_columns(spark, folder):
    text = plan(from_tables.daily_content_hits(spark, folder))
    assert "ReadSchema: struct<cmsType:string,cmsId:bigint,dt:string>" in text
    assert "PushedFilters: [IsNotNull(dt), IsNotNull(cmsType), EqualTo(dt,20240310), EqualTo(cmsType,video)]" in text


def test_range_lookup_is_a_broadcast_hash_join(spark, folder):
    text = plan(from_tables.enrich_ip_city(spark, folder))
    assert "BroadcastHashJoin" in text and "NestedLoop" not in text and "CartesianProduct" not in text


def test_rankings_use_group_limits(spark, folder):
    assert "WindowGroupLimit" in plan(from_tables.top_content_per_city(spark, folder))
    assert "WindowGroupLimit" in plan(from_tables.top_content_all_days(spark, folder))
    assert "WindowGroupLimit" in plan(from_tables.hot_ip_report(spark, folder))


def test_counts_aggregate_before_the_shuffle(spark, folder):
    text = plan(from_tables.daily_hits_by_type(spark, folder))
    assert text.index("partial_count") > text.index("Exchange")  # listed bottom-up: partial below the exchange


@pytest.mark.parametrize(
    "name",
    [
        "raw_log_daily_report",
        "clean_rows",
        "type_access_records",
        "sessionize_ip_visits",
        "late_line_report",
        "approx_top_content",
        "read_delimited",
    ],
)
def test_no_python_in_plans(spark, folder, name):
    text = plan(getattr(from_tables, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in text


def test_raw_lines_are_split_once(spark, folder):
    text = plan(jobs.raw_as_formatted(load_table(spark, folder, "access_raw")))
    assert text.count("split(rtrim(value") == 1
