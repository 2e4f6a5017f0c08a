"""Helpers that compare a Spark DataFrame with a DuckDB query over the same tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "access_raw",
    "access_tsv",
    "access_clean",
    "ip_ranges",
    "day_video_topn_stat",
    "day_city_video_topn_stat",
    "people_lines",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every table registered as a view over its Parquet file."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def normalized(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, folder: str, sql: str, float_tol: float = 1e-9):
    """Assert that ``spark_df`` and ``sql`` give the same multiset of rows.

    Column names must match in order; doubles compare within ``float_tol``.
    """
    columns, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns], (spark_df.columns, columns)
    actual = [tuple(r) for r in spark_df.collect()]
    if normalized(actual) == normalized(expected):
        return
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} vs sql {len(expected)}"
    key = lambda r: tuple((v is None, str(type(v)), v if not isinstance(v, float) else 0.0) for v in r)
    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    for ra, re in zip(a, e):
        for va, ve in zip(ra, re):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None and abs(va - ve) <= float_tol * max(1.0, abs(ve)), (ra, re)
            else:
                assert va == ve, (ra, re)
