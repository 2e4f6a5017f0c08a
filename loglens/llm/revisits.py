"""Crawled "not modified" answers resolved to the full responses they stand for.

A revisit record holds only the headers of a 304 answer.  It is joined, as of its
own time, to the latest earlier full response for the same canonical URL; if the
validators agree, the response's headers are updated with those the answer may
change.  Only metadata moves; bodies stay where ``source_id`` points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body, which a 304 answer must not change.
FIXED_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")
#: Seconds of records ordered by one task for a URL.
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port or fragment, ``/`` for an empty path, sorted parameters."""
    pattern = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)\??([^#]*)"
    scheme, host, path, query = (F.regexp_extract(F.trim(url), pattern, i) for i in range(1, 5))
    scheme = F.lower(scheme)
    port = F.when(scheme == "http", F.lit(r":80$")).when(scheme == "https", F.lit(r":443$")).otherwise(F.lit(r":$"))
    return F.when(scheme == "", F.trim(url)).otherwise(
        F.concat(
            scheme,
            F.lit("://"),
            F.regexp_replace(F.lower(host), port, F.lit("")),
            F.when(path == "", "/").otherwise(path),
            F.when(query == "", "").otherwise(F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))),
        )
    )


def _lowered(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ only in case, the last stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(
        named, lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == e["key"])
    )
    return F.map_from_entries(last)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of ``records`` (record_id, kind, url, time, digest, headers).

    ``kind`` is ``response`` or ``revisit``; other records are ignored.  Returns
    record_id, url (canonical), time, source_id, outcome and headers:

    - ``resolved``: headers of the response, updated by the revisit's own;
    - ``changed``: ETag, Last-Modified or digest, where both records have them,
      differ; so the earlier response is not the one meant;
    - ``unconfirmed``: the records have none of these in common, so nothing
      shows that the earlier response is the one meant;
    - ``missing``: no earlier response, or no URL or time to look for one.

    The last three have null headers, and ``missing`` has no source either.  Of
    responses with equal times the greatest record_id counts; a response at the
    revisit's own time is not earlier.
    """
    known = records.filter(F.col("kind").isin("response", "revisit")).select(
        "record_id",
        "kind",
        canonical_url(F.col("url")).alias("url"),
        "time",
        "digest",
        _lowered(F.col("headers")).alias("headers"),
    )
    usable = F.col("url").isNotNull() & F.col("time").isNotNull()
    cut = F.floor(F.unix_timestamp("time") / SLICE_SECONDS)
    full = F.when(F.col("kind") == "response", F.struct("time", "record_id", "digest", "headers"))
    sliced = known.filter(usable).withColumn("slice", cut).withColumn("full", full)

    # The latest response within the slice, else the last one of any slice before it.
    earlier = Window.partitionBy("url", "slice").orderBy(F.unix_micros(F.col("time").cast("timestamp")))
    within = F.max_by("full", F.struct("full.time", "full.record_id")).over(earlier.rangeBetween(Window.unboundedPreceding, -1))
    slices = sliced.groupBy("url", "slice").agg(F.max_by("full", F.struct("full.time", "full.record_id")).alias("latest"))
    past = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("url", "slice", F.last("latest", ignorenulls=True).over(past).alias("before"))
    found = (
        sliced.withColumn("within", within)
        .filter("kind = 'revisit'")
        .join(slices, ["url", "slice"])
        .withColumn("source", F.coalesce("within", "before"))
        .select("record_id", "url", "time", "digest", "headers", "source")
    )
    lost = known.filter((F.col("kind") == "revisit") & ~usable)
    found = found.unionByName(lost.select("record_id", "url", "time", "digest", "headers"), allowMissingColumns=True)

    same = [F.col("digest") == F.col("source.digest")]
    for name in ("etag", "last-modified"):
        mine, theirs = (F.regexp_replace(F.element_at(h, name), "^W/", "") for h in (F.col("headers"), F.col("source.headers")))
        same.append(mine == theirs)
    agreed = F.least(*same)  # false before true; null when the records share no validator
    outcome = (
        F.when(F.col("source").isNull(), "missing")
        .when(agreed.isNull(), "unconfirmed")
        .when(agreed, "resolved")
        .otherwise("changed")
    )
    new = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    old = F.map_filter("source.headers", lambda name, _: ~F.map_contains_key(new, name))
    return found.select(
        "record_id",
        "url",
        "time",
        F.col("source.record_id").alias("source_id"),
        outcome.alias("outcome"),
        F.when(outcome == "resolved", F.map_concat(old, new)).alias("headers"),
    )
