"""Writers: text and Parquet folders, the catalog table and a JDBC database
(an in-memory Derby database inside the Spark JVM)."""

import os
import time
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loglens import schemas
from loglens.operators import reports
from loglens.sinks import files
from loglens.sources.logs import load_table, read_clean_log
from tests.compare import data_dir

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="module")
def clean(spark):
    return load_table(spark, data_dir("sf0.001"), "access_clean").select(*schemas.CLEAN_COLUMNS)


def test_formatted_log_refuses_existing_folder(spark, tmp_folder):
    rows = spark.createDataFrame([("2024-01-10 00:00:01", "http://x/video/1", "5", "192.0.2.1")] * 2, schemas.FORMATTED)
    out = os.path.join(tmp_folder, "out")
    files.write_formatted_log(rows, out)
    with pytest.raises(AnalysisException):
        files.write_formatted_log(rows.limit(1), out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert lines == ["2024-01-10 00:00:01\thttp://x/video/1\t5\t192.0.2.1"] * 2


def test_clean_table_overwrite_modes(spark, clean, tmp_folder):
    path = os.path.join(tmp_folder, "clean")
    clean.limit(5).withColumn("dt", F.lit("20240229")).write.partitionBy("dt").parquet(path)
    files.write_clean_log(clean, path, one_file_per_day=True)
    back = read_clean_log(spark, path)
    assert back.where(F.col("dt") == "20240229").count() == 0
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    per_day = files.day_files(spark, path).collect()
    assert all(r["files"] == 1 for r in per_day)
    one_day = clean.where(F.col("dt") == "20240310")
    files.write_clean_log(one_day.limit(3), path, replace_days_only=True)
    back = read_clean_log(spark, path)
    assert back.where(F.col("dt") == "20240310").count() == 3
    assert back.where(F.col("dt") != "20240310").count() == clean.where(F.col("dt") != "20240310").count()


def test_text_partition_lines(spark, tmp_folder):
    rows = spark.createDataFrame(
        [("20240110", 7, 3), ("20240110", None, 2), ("20240111", 8, 1)], "dt string, cmsId long, times long"
    )
    folder = files.write_text_partition(rows, tmp_folder, "dt", "20240110", ["cmsId", "times"])
    assert folder.endswith("dt=20240110")
    assert sorted(r["value"] for r in spark.read.text(folder).collect()) == [",2,20240110", "7,3,20240110"]
    files.write_text_partition(rows.limit(1), tmp_folder, "dt", "20240110", ["cmsId", "times"])
    assert [r["value"] for r in spark.read.text(folder).collect()] == ["7,3,20240110"]


@pytest.mark.parametrize("value", ["", "..", "2024/03/10", "..\\x"])
def test_text_partition_rejects_path_values(spark, tmp_folder, value):
    rows = spark.createDataFrame([("x", 1, 1)], "dt string, cmsId long, times long")
    with pytest.raises(ValueError):
        files.write_text_partition(rows, tmp_folder, "dt", value, ["cmsId", "times"])


def test_day_value_is_bound_not_pasted(spark, clean):
    from loglens.operators.sql import query_access_logs

    hostile = "20240310' OR '1'='1"
    assert query_access_logs(spark, clean, hostile).count() == 0
    assert query_access_logs(spark, clean, "20240310").count() == reports.daily_content_hits(clean, "20240310").count()
