"""Upkeep of stored tables on small made-up rows: new IP ranges, erased addresses, count logs."""

import os
import uuid

import pytest

from loglens import schemas
from loglens.operators import audiences
from loglens.sources.logs import read_clean_log

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
LOW, HIGH = (1, 16777216, "West"), (16777217, 33554431, "East")


def clean(spark, *rows):
    """Clean rows from (id, ip, city, day)."""
    return spark.createDataFrame([("u", "video", number, 1, ip, city, "t", day) for number, ip, city, day in rows], schemas.CLEAN)


def ranges(spark, *rows):
    return spark.createDataFrame(rows, schemas.IP_RANGES)


def day_files(path):
    return {os.path.join(root, name) for root, _, names in os.walk(path) for name in names if name.startswith("part-")}


@pytest.mark.parametrize("tile_ids", [1, 2, 1000])
def test_related_content_of_busy_addresses(spark, tile_ids):
    seen = {1: "abcd", 2: "abcd", 3: "abc", 4: "ab", 5: "bcdefgh"}
    rows = clean(spark, *((number, ip, "A", "20240301") for number, ips in seen.items() for ip in ips + ips[0]))
    found = {(r["cmsId"], r["related_id"]): (r["shared"], r["score"], r["score_rank"])
             for r in audiences.related_content(rows, n=1, tile_ids=tile_ids).collect()}
    assert found == {(1, 2): (4, 1.0, 1), (2, 1): (4, 1.0, 1), (3, 1): (3, 0.75, 1), (3, 2): (3, 0.75, 1),
                     (5, 1): (3, 3 / 8, 1), (5, 2): (3, 3 / 8, 1)}
