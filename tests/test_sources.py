"""Readers of text log folders and of the day-partitioned clean table."""

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loglens import schemas
from loglens.sources.logs import load_table, read_clean_log, read_log_lines
from tests.compare import data_dir


def test_line_numbers_across_many_splits(spark, tmp_folder):
    # Made-up log files; small split size so one file spans many input splits.
    os.makedirs(os.path.join(tmp_folder, "a", "b"))
    expected = []
    for name, n in (("a/big.log", 4000), ("a/b/small.log", 3), ("one.log", 1)):
        with open(os.path.join(tmp_folder, name), "w", encoding="utf-8", newline="") as handle:
            for i in range(n):
                line = f"{name} line {i + 1} " + "x" * (i % 17)
                handle.write(line + ("\r\n" if i % 5 == 0 else "\n"))
                expected.append((name, line, i + 1))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_log_lines(spark, tmp_folder, line_numbers=True)
        splits = spark.read.option("recursiveFileLookup", "true").text(tmp_folder).rdd.getNumPartitions()
        got = sorted((r["file"], r["value"], r["line_no"]) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert splits > 10
    assert got == sorted(expected)


def test_lines_keep_inner_carriage_returns_and_empty_lines(spark, tmp_folder):
    with open(os.path.join(tmp_folder, "x.log"), "w", encoding="utf-8", newline="") as handle:
        handle.write("a\rb\n\nété\r\n")
    got = [(r["file"], r["value"]) for r in read_log_lines(spark, tmp_folder).collect()]
    assert got == [("x.log", "a\rb"), ("x.log", ""), ("x.log", "été")]


def test_file_names_are_decoded(spark, tmp_folder):
    names = ["sub dir/a b.log", "c%d.log", "é.log", "x+y.log"]
    os.makedirs(os.path.join(tmp_folder, "sub dir"))
    for name in names:
        with open(os.path.join(tmp_folder, name), "w", encoding="utf-8") as handle:
            handle.write("line\n")
    assert sorted(r["file"] for r in read_log_lines(spark, tmp_folder).collect()) == sorted(names)


def test_clean_table_days_stay_text(spark: SparkSession, tmp_folder):
    clean = load_table(spark, data_dir("sf0.001"), "access_clean").select(*schemas.CLEAN_COLUMNS)
    path = os.path.join(tmp_folder, "clean")
    clean.write.partitionBy("dt").parquet(path)
    back = read_clean_log(spark, path)
    assert dict(back.dtypes)["dt"] == "string"
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    assert back.where(F.col("dt") == "notadate").count() == clean.where(F.col("dt") == "notadate").count()
