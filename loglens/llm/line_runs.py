"""Lines that many documents share, removed batch by batch against runs of line hashes.

``LineRuns`` remembers every line seen.  Each batch leaves one run: a table of
the hashes that no earlier run has, sorted and bucketed by hash.  A new batch is
anti-joined with the runs by merging, bucket by bucket, so the runs are never
shuffled again.  When a level has gathered ``FAN`` runs they are merged into one
run of the next level, so there are few of them however many batches came.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import kept, shared_folder

#: Runs that a level gathers before they are merged into one run of the next level.
FAN = 3
#: Batches that one table is dealt into.
BATCHES = 4
#: A line in more than one of so many lines is frequent.
HOT_LINES = 10_000
SPACE = b" \t\n\v\f\r"


class Run(NamedTuple):
    """A catalog table of lines (``key`` and more), and how often its rows were merged."""

    table: str
    level: int


class LineRuns:
    """All lines seen, in levels of sorted runs; no line stands in two runs.

    ``runs`` may be those of an earlier ``LineRuns``, to go on where it stopped.  Files
    and catalog entries of merged runs stay, since readers may still use them.
    """

    def __init__(self, spark: SparkSession, runs: Iterable[Run] = ()) -> None:
        self.spark = spark
        self.runs = list(runs)

    def _write(self, lines: DataFrame, level: int) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        path = f"{shared_folder(self.spark)}/{table}"
        lines.write.bucketBy(buckets, "key").sortBy("key").option("path", path).saveAsTable(table)
        self.runs.append(Run(table, level))
        return self.spark.table(table)

    def add(self, lines: DataFrame) -> DataFrame:
        """Remember ``lines``, one row per ``key``, and return those that no earlier batch had."""
        lines = lines.repartition("key")
        for run in self.runs:
            lines = lines.join(self.spark.table(run.table).select("key").hint("merge"), "key", "left_anti")
        fresh = self._write(lines, 0)
        level = 0
        while len([run for run in self.runs if run.level == level]) >= FAN:
            merged = self.seen(level).repartition("key")
            self.runs = [run for run in self.runs if run.level != level]
            level += 1
            self._write(merged, level)
        return fresh

    def seen(self, level: int | None = None) -> DataFrame:
        """All lines added, or those in the runs of one level."""
        runs = [self.spark.table(run.table) for run in self.runs if level in (None, run.level)]
        return functools.reduce(DataFrame.unionByName, runs)


def line_keys(text: str | None, least: int) -> list[bytes | None]:
    """Per line the 128-bit hash of its key, or null if the key has under ``least`` characters.

    A key is the line without white space at its ends, with A-Z in lower case.
    """
    keys = (line.strip(SPACE).lower() for line in (text or "").encode().split(b"\n"))
    return [
        xxhash.xxh3_128_digest(key) if len(key) >= least and (key.isascii() or len(key.decode()) >= least) else None
        for key in keys
    ]


def _distinct_keys(least: int):
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [list(dict.fromkeys(filter(None, line_keys(text.as_py(), least)))) for text in texts]
            yield pa.array(found, pa.list_(pa.binary()))

    return F.arrow_udf(keys, "array<binary>")


def _without(least: int):
    def drop(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, repeated in batches:
            rows = []
            for text, gone in zip(texts, repeated):
                text, gone = text.as_py() or "", set(gone.as_py() or ())
                lines = text.split("\n")
                left = [line for line, key in zip(lines, line_keys(text, least)) if key not in gone] if gone else lines
                rows.append({"n_lines": len(lines), "n_dropped": len(lines) - len(left), "kept": "\n".join(left)})
            yield pa.array(rows, pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("kept", pa.string())]))

    return F.arrow_udf(drop, "struct<n_lines:long,n_dropped:long,kept:string>")


def _find(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """``lines`` whose key is in ``shared`` (key, keeper, n_docs), with those columns.

    Fewer than ``HOT_LINES`` keys can each hold more than that fraction of all lines.
    They are broadcast; the others are joined by a shuffle, where no task gets a line
    that a large part of the documents share.
    """
    limit = lines.count() // HOT_LINES
    hot = F.broadcast(shared.filter(F.col("n_docs") > limit))
    rest = lines.join(hot, "key", "left_anti").join(shared.filter(F.col("n_docs") <= limit), "key")
    return lines.join(hot, "key").unionByName(rest)


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, batches: int = BATCHES) -> DataFrame:
    """``docs`` (doc_id, text) without the lines that ``least_docs`` documents or more share.

    Lines are compared by ``line_keys``; keys under ``least_chars`` characters always
    stay.  The document with the largest ``doc_id`` keeps its lines, all of them if the
    same line stands there more than once.  Columns: doc_id, n_lines (before), n_dropped
    and kept (the text left).

    A null text is one empty line.  Rows that repeat a ``doc_id`` count as documents of
    their own but keep or lose a line together; those without one come before all others.
    Other columns are ignored and an empty table gives an empty one.

    Documents go through ``LineRuns`` in batches, the largest ids first, so that the first
    document seen with a line is the one to keep it.
    """
    docs = docs.select("doc_id", "text")
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = sum((F.coalesce(F.col("doc_id") <= cut, F.lit(True)).cast("int") for cut in cuts), F.lit(0))
    keys = F.explode(_distinct_keys(least_chars)(F.col("text")))
    lines = kept(docs.select("doc_id", batch.alias("batch"), keys.alias("key")), "batch")

    runs, again = LineRuns(docs.sparkSession), []
    for number in range(len(cuts) + 1):
        found = kept(
            lines.filter(F.col("batch") == number).groupBy("key").agg(F.max("doc_id").alias("keeper"), F.count("*").alias("n"))
        )
        fresh = runs.add(found)
        again.append(found.join(fresh.select("key").hint("merge"), "key", "left_anti").select("key", "n"))
    later = functools.reduce(DataFrame.unionByName, again).groupBy("key").agg(F.sum("n").alias("more"))
    n_docs = F.col("n") + F.coalesce("more", F.lit(0))
    shared = runs.seen().join(later, "key", "left").select("key", "keeper", n_docs.alias("n_docs"))
    shared = kept(shared.filter(F.col("n_docs") >= least_docs))

    lost = _find(lines.select("doc_id", "key"), shared).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    lost = lost.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("key").alias("lost"))
    both = docs.join(lost, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    return both.select("doc_id", _without(least_chars)(F.col("text"), F.col("lost")).alias("new")).select("doc_id", "new.*")
