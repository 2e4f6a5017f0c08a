"""Dropping shared lines against a plain version, on made-up documents."""

import collections
import random

from pyspark.sql import functions as F

from loglens.llm import line_runs

DOCS = "doc_id long, text string, key string, n string"


def plain(rows, least_chars, least_docs):
    """Lines per document, how many go and the text left."""
    def key(line):
        return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})

    held = collections.defaultdict(list)
    for doc, text in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            held[line].append(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [
            line for line in lines
            if len(key(line)) < least_chars or len(held[key(line)]) < least_docs or max(held[key(line)]) == doc
        ]
        out[doc] = (len(lines), len(lines) - len(left), "\n".join(left))
    return out


def found(spark, rows, **options):
    docs = spark.createDataFrame([(doc, text, "clash", "clash") for doc, text in rows], DOCS)
    return {row[0]: tuple(row)[1:] for row in line_runs.drop_repeated_lines(docs, **options).collect()}


def test_equals_plain_version(spark):
    rng = random.Random(2)
    lines = [f"Line {i} ÄÖ" + "x" * (i % 7) for i in range(40)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "\r\n".join(lines))]
    for doc in range(4, 120):
        chosen = rng.choices(lines, weights=range(1, 41), k=rng.randint(0, 12))
        rows.append((doc * 3, "\n".join(rng.choice([line, line.replace("L", "l"), f"\t{line} "]) for line in chosen)))
    for batches in (1, 4):
        assert found(spark, rows, least_chars=12, least_docs=5, batches=batches) == plain(rows, 12, 5)


def test_length_counts_characters_and_last_document_keeps_repeats(spark):
    rows = [(doc, "ä" * 40 + "\n" + "ü" * 39 + "\n" + "ä" * 40) for doc in range(5)]
    result = found(spark, rows)
    assert result[4] == (3, 0, rows[4][1])
    assert all(result[doc] == (3, 2, "ü" * 39) for doc in range(4))


def test_odd_rows(spark):
    line = "the same long line in every one of these documents"
    docs = spark.createDataFrame([(None, line, "", ""), (None, line, "", ""), (1, line, "", ""), (9, line, "", ""), (9, line, "", "")], DOCS)
    result = sorted((row["doc_id"] or 0, row["n_dropped"]) for row in line_runs.drop_repeated_lines(docs).collect())
    assert result == [(0, 1), (0, 1), (1, 1), (9, 0), (9, 0)]
    assert line_runs.drop_repeated_lines(docs.limit(0)).count() == 0


def test_runs_are_merged_and_never_hold_a_line_twice(spark):
    runs, seen = line_runs.LineRuns(spark), set()
    for batch in range(7):
        keys = {(batch * 3 + i) % 17 for i in range(6)}
        lines = spark.createDataFrame([(bytes([k]),) for k in keys], "key binary")
        assert {row["key"][0] for row in runs.add(lines).collect()} == keys - seen
        seen |= keys
    assert sorted(run.level for run in runs.runs) == [0, 1, 1]
    again = line_runs.LineRuns(spark, runs.runs)
    assert sorted(row["key"][0] for row in again.seen().collect()) == sorted(seen)


def test_runs_are_joined_without_a_shuffle(spark):
    runs = line_runs.LineRuns(spark)
    runs.add(spark.range(1000).select(F.col("id").cast("string").cast("binary").alias("key")))
    lines = spark.range(500, 1500).select(F.col("id").cast("string").cast("binary").alias("key")).repartition("key")
    joined = lines.join(runs.seen().hint("merge"), "key", "left_anti")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert joined.count() == 500
