"""Spelling variants against a comparison of all words, on made-up words."""

import collections
import random
import re

from loglens.llm import spellings


def near(a, b):
    """Whether one inserted, deleted or replaced character makes the words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(texts, least_chars, least_count):
    lowered = ((text or "").translate({c: c + 32 for c in range(65, 91)}) for text in texts)
    counts = collections.Counter(word for text in lowered for word in re.findall("[a-zA-ZÀ-ÿ]+", text))
    counts = {word: n for word, n in counts.items() if len(word) >= least_chars and n >= least_count}
    partners = {word: [other for other in counts if near(word, other)] for word in counts}
    forms = {}
    for word, others in partners.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 2 * counts[word]:
            forms[word] = best
    out = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out[word] = (form, root, n, len(partners[word]), counts.get(form))
    return out


def found(spark, texts, **options):
    table = spark.createDataFrame([(text, 1, "clash") for text in texts], "text string, n long, word string")
    return {row[0]: tuple(row)[1:] for row in spellings.spelling_variants(table, **options).collect()}


def test_equals_comparison_of_all_words(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abéÀz", k=rng.randint(3, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(400)], k=60)) for _ in range(60)]
    texts += [None, "", "123 --", "Aaaaa aaaaa; AAAAA,aaaab"]
    for options in ({"least_chars": 3, "least_count": 1}, {"least_chars": 5, "least_count": 3}):
        assert found(spark, texts, **options) == plain(texts, **options)


def test_chains_ties_and_long_words(spark):
    long = "lang" * 15
    counts = {"abcde": 24, "abcdf": 12, "abcgf": 6, "abhgf": 3, "zzzzy": 6, "zzzzx": 6, "zzzzz": 3, long: 9, long[1:]: 3}
    result = found(spark, [" ".join([word] * n) for word, n in counts.items()])
    assert result["abhgf"] == ("abcgf", "abcde", 3, 1, 6)
    assert result["zzzzz"] == ("zzzzx", "zzzzx", 3, 2, 6)
    assert result[long[1:]] == (long, long, 3, 1, 9)
    assert found(spark, [None]) == {}


def test_states_of_all_words_are_not_broadcast(spark):
    """However small the words' files are; only few remaining states may be."""
    words = [(3, False, "abcde"), (3, False, "abcdf"), (3, True, "edcba"), (3, True, "fdcba")]
    words = spark.createDataFrame(words, "n long, backwards boolean, spelled string")
    edges = spellings.kept(spellings._edges(words))
    states = spellings._first_edits(words, edges)
    many = spellings._next_level(states, edges, spellings.BROADCAST_LETTERS + 1)
    for found in (states, many):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
