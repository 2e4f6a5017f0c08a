"""Scores of made-up texts must follow from the table alone."""

from dataclasses import replace

import numpy as np
import pytest

from loglens.llm import likelihood, vocabulary


def test_partitions_do_not_change_scores(spark):
    random = np.random.default_rng(3)
    known = ["".join(map(chr, random.integers(97, 123, random.integers(2, 12)))) for _ in range(400)]
    rows = [(i, " ".join(random.choice(known, 30)), "ab"[i % 2]) for i in range(80)] + [(80, None, None), (81, "", "a")]
    scores = []
    for partitions in (1, 7):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(partitions)
        found = likelihood.score_documents(docs, docs.filter("doc_id % 10 <> 0"), vocabulary.read_vocabulary()).collect()
        scores.append({r["doc_id"]: r["score"] for r in found})
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)
    assert len(scores[0]) == len(rows)


def test_every_step_fits_pieces_to_all_words(spark):
    random = np.random.default_rng(5)
    known = ["".join(map(chr, random.integers(97, 123, random.integers(2, 12)))) for _ in range(200)]
    words = likelihood.distinct_words([" ".join(known).encode()])
    fitted = start = vocabulary.read_vocabulary()
    for _ in range(likelihood.FIT_STEPS):
        lattices = vocabulary.Lattices(fitted)
        weights = lattices.log_weights.astype(np.float64)
        expected = likelihood.Segmentations(words, lattices).expected_pieces(weights)
        fitted = replace(fitted, log_weights=likelihood._fitted(weights, expected))
    rows = [(int(key), bytearray(spelling)) for key, spelling in zip(words.keys, words.spellings())]
    table = spark.createDataFrame(rows, "word long, spelling binary").repartition(3)
    assert likelihood.fit_pieces(table, start).log_weights == pytest.approx(fitted.log_weights, rel=1e-9)
