"""Connected components of large graphs, and tables kept between steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors share.

    A local session without that setting gets a new temporary folder; on a cluster
    that would lose data, so the setting is required there.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.conf.get("spark.master").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="loglens-")
        spark.conf.set("spark.checkpoint.dir", shared)
    return shared.rstrip("/")


def kept(df: DataFrame, *partitions: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, by folders of ``partitions`` if named.

    Later steps then neither repeat the work nor depend on any executor.
    """
    path = f"{shared_folder(df.sparkSession)}/kept-{uuid.uuid4().hex}"
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every id in ``edges`` (a, b).

    Each round joins every vertex to the least of itself and its neighbours and
    contracts the graph, until no edge is left.  The least goes by id and by a
    hash of the id in turn, so long chains shrink as fast as stars.  An edge
    from an id to itself is allowed; an empty table gives an empty one.
    """
    edges = kept(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).distinct())
    labels = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("label", F.col("id"))
    edges = edges.filter("a <> b")
    by_hash = False
    while not edges.isEmpty():
        rank = (lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))) if by_hash else (
            lambda c: F.struct(F.lit(0).alias("h"), F.col(c).alias("v"))
        )
        both = edges.union(edges.select("b", "a"))
        parents = kept(both.groupBy("a").agg(F.least(rank("a"), F.min(rank("b"))).getField("v").alias("parent")))
        labels = kept(
            labels.join(parents, labels["label"] == parents["a"], "left").select(
                "id", F.coalesce("parent", "label").alias("label")
            )
        )
        edges = kept(
            edges.join(parents.select("a", F.col("parent").alias("pa")), "a")
            .join(parents.select(F.col("a").alias("b"), F.col("parent").alias("pb")), "b")
            .filter("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct()
        )
        by_hash = not by_hash
    least = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(least, "label").select("id", "component")
