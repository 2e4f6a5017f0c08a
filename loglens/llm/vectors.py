"""Near-duplicate embeddings, found by exact search over quantised tiles.

The vectors of a label are dealt into tiles and every pair of tiles is one unit
of work.  There, unit vectors are rounded to 8-bit integers, whose products are
cheap and exact.  The rounding error of each vector is known, so it bounds the
error of every product; only pairs that may reach the threshold within that
bound are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components, kept

#: Vectors in a tile; a pair of tiles needs about 50 MB.
TILE_VECTORS = 1024
#: Pairs recomputed at once in double precision.
_PAIRS = 50_000


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, the length of the coded vectors and of the errors."""
    scales = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scales[:, None]).astype(np.int8)
    coded = codes * scales[:, None]
    return codes, scales, np.linalg.norm(coded, axis=1), np.linalg.norm(units - coded, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs whose cosine in double precision reaches ``threshold``."""
    norms = [np.linalg.norm(x, axis=1) for x in (left, right)]
    (a, sa, la, ea), (b, sb, _, eb) = (quantise(x / n[:, None]) for x, n in zip((left, right), norms))
    # 32-bit floats hold sums of code products exactly below 2**24.
    exact = np.float32 if left.shape[1] * 127**2 < 2**24 else np.float64
    products = (a.astype(exact) @ b.astype(exact).T) * np.outer(sa, sb)
    bound = la[:, None] * eb + ea[:, None]
    i, j = np.nonzero(products + bound >= threshold - 1e-9)
    near = np.zeros(len(i), bool)
    for at in range(0, len(i), _PAIRS):
        p, q = i[at : at + _PAIRS], j[at : at + _PAIRS]
        near[at : at + _PAIRS] = np.einsum("ij,ij->i", left[p], right[q]) / (norms[0][p] * norms[1][q]) >= threshold
    return i[near], j[near]


def _linked(table: pa.Table, threshold: float) -> pa.Table:
    """Links within one pair of tiles: per vector the copies it links to, and the least id it is tied to."""
    ids, copies = (table[c].to_numpy() for c in ("vec_id", "copies"))
    data = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    tiles, first = table["tile"].to_numpy(), table["tile_a"][0].as_py()
    a = np.flatnonzero(tiles == first)
    b = a if table["tile_b"][0].as_py() == first else np.flatnonzero(tiles != first)
    if not len(a) or not len(b):
        i = j = np.zeros(0, np.int64)
    else:
        i, j = close_pairs(data[a], data[b], threshold)
        i, j = a[i], b[j]
    if b is a:
        i, j = i[i != j], j[i != j]
    else:
        i, j = np.concatenate([i, j]), np.concatenate([j, i])
    links = np.bincount(i, copies[j], len(ids)).astype(np.int64)
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, i, least[j])
        if (before == least).all():
            break
    has = links > 0
    return pa.table({"vec_id": ids[has], "links": links[has], "least": least[has]})


def near_vectors(vectors: DataFrame, threshold: float = 0.93, tile_vectors: int = TILE_VECTORS) -> DataFrame:
    """Links and components of ``vectors`` (vec_id, embedding, label).

    Vectors link when they share a label and their cosine is at least
    ``threshold``.  Returns vec_id, n_links, component_id (the smallest vec_id
    reachable, itself included) and kept (whether that is its own).  Equal
    vectors are compared as one and counted as many.  A null label, and a
    vector that is null, all zero, or has a null or non-finite component, link
    with nothing; vectors of different length never link.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), "label")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = kept(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    group = ["label", "width"]
    sized = distinct.withColumn("width", F.size("vector"))
    tiles = sized.groupBy(*group).agg(F.ceil(F.count("*") / tile_vectors).cast("int").alias("tiles"))
    dealt = (
        sized.join(tiles, group)
        .withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("tile_a", F.least("tile", "other"))
        .withColumn("tile_b", F.greatest("tile", "other"))
    )
    found = kept(
        dealt.groupBy(*group, "tile_a", "tile_b").applyInArrow(
            lambda table: _linked(table, threshold), "vec_id long, links long, least long"
        )
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    known = (
        distinct.join(links, "vec_id", "left")
        .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    linked = usable.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    others = rows.filter(~F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    alone = others.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
