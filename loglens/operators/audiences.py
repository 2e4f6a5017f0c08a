"""Content that shares its audience."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens import settings

#: Content ids of one address that are paired in one group.
TILE_IDS = 1_000


def related_content(
    clean: DataFrame,
    kind: str = settings.REPORT_KIND,
    least_shared: int = 3,
    n: int = 10,
    tile_ids: int = TILE_IDS,
) -> DataFrame:
    """For each content id the ``n`` ids that share most of its audience, ties kept.

    An audience is the set of addresses that opened the id; ``score`` is the shared part
    of both audiences together.  Pairs with fewer than ``least_shared`` common addresses
    are left out, and so, before any pairing, are ids with fewer addresses than that.
    The ids of a busy address are dealt into tiles and each pair of tiles is a group of
    its own, so a crawler that opened everything is spread over many tasks.
    Columns: ``cmsId, related_id, shared, score, score_rank``.
    """
    seen = clean.where((F.col("cmsType") == F.lit(kind)) & F.col("ip").isNotNull() & F.col("cmsId").isNotNull())
    seen = seen.select("ip", "cmsId").distinct()
    sizes = seen.groupBy("cmsId").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_shared)
    seen = seen.join(sizes, "cmsId")
    tiles = seen.groupBy("ip").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") > 1)
    tiles = tiles.select("ip", F.ceil(F.col("ids") / tile_ids).alias("tiles"))
    tile = F.pmod(F.xxhash64("cmsId"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))
    dealt = seen.join(tiles, "ip").withColumn("tile", tile).withColumn("other", other)
    dealt = dealt.select("ip", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "cmsId", "size")
    a, b = dealt.alias("a"), dealt.alias("b")
    same_group = (F.col("a.ip") == F.col("b.ip")) & (F.col("a.low") == F.col("b.low")) & (F.col("a.high") == F.col("b.high"))
    # Two ids of one tile meet in that tile's own group only.
    once = (F.col("a.low") == F.col("a.high")) | (F.col("a.tile") != F.col("b.tile"))
    pairs = a.join(b, same_group & once & (F.col("a.cmsId") < F.col("b.cmsId")))
    shared = (
        pairs.groupBy(F.col("a.cmsId").alias("x"), F.col("b.cmsId").alias("y"))
        .agg(F.count(F.lit(1)).alias("shared"), F.first(F.col("a.size") + F.col("b.size")).alias("both"))
        .where(F.col("shared") >= least_shared)
    )
    directions = F.explode(F.array(F.struct(F.col("x").alias("cmsId"), F.col("y").alias("related_id")),
                                   F.struct(F.col("y").alias("cmsId"), F.col("x").alias("related_id"))))
    scored = shared.select(directions.alias("d"), "shared", (F.col("shared") / (F.col("both") - F.col("shared"))).alias("score"))
    best = Window.partitionBy("cmsId").orderBy(F.col("score").desc())
    ranked = scored.select("d.*", "shared", "score").withColumn("score_rank", F.rank().over(best))
    return ranked.where(F.col("score_rank") <= n)
