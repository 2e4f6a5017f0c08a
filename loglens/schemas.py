"""Schemas of the datasets the pipeline reads and writes."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Clean access table: one row per kept request, partitioned on disk by ``dt``.
CLEAN_COLUMNS = ("url", "cmsType", "cmsId", "traffic", "ip", "city", "time", "dt")

CLEAN = StructType(
    [
        StructField("url", StringType()),
        StructField("cmsType", StringType()),
        StructField("cmsId", LongType()),
        StructField("traffic", LongType()),
        StructField("ip", StringType()),
        StructField("city", StringType()),
        StructField("time", StringType()),
        StructField("dt", StringType()),
    ]
)

# Formatted log: four tab-separated text fields.
FORMATTED = StructType(
    [
        StructField("time", StringType()),
        StructField("url", StringType()),
        StructField("traffic", StringType()),
        StructField("ip", StringType()),
    ]
)

# Daily hits per content id.
DAILY_HITS = StructType(
    [
        StructField("dt", StringType()),
        StructField("cmsId", LongType()),
        StructField("times", LongType()),
    ]
)

# Daily per-city ranking.
CITY_RANKING = StructType(
    [
        StructField("dt", StringType()),
        StructField("cmsId", LongType()),
        StructField("city", StringType()),
        StructField("times", LongType()),
        StructField("times_rank", IntegerType()),
    ]
)

# Per-city ranking kept by the streaming job, partitioned on disk by ``dt``.
CITY_TOPN = StructType(
    [
        StructField("city", StringType()),
        StructField("cmsId", LongType()),
        StructField("times", LongType()),
        StructField("times_rank", IntegerType()),
        StructField("dt", StringType()),
    ]
)

# IPv4 region ranges, both ends inclusive.
IP_RANGES = StructType(
    [
        StructField("ip_start", LongType()),
        StructField("ip_end", LongType()),
        StructField("city", StringType()),
    ]
)

# Catalog report table: every column is text.
CATALOG_REPORT_COLUMNS = (("cms_id", "STRING"), ("times", "STRING"))

# Comma-separated people text.
PEOPLE = StructType(
    [
        StructField("name", StringType()),
        StructField("age", StringType()),
    ]
)
