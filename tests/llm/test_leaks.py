"""Benchmark passages with made-up edits, against a plain edit distance."""

import numpy as np

from loglens.llm.leaks import EDIT_SHARE, Items, edit_distance_within, leaks_of


def plain_distance(item: bytes, text: bytes) -> int:
    """Least edits from ``item`` to a substring of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(random, data: bytes, edits: int) -> bytes:
    out = bytearray(data)
    for _ in range(edits):
        place, letter = int(random.integers(len(out))), int(random.integers(97, 123))
        kind = random.integers(3)
        out[place : place + (kind > 0)] = b"" if kind == 1 else bytes([letter])
    return bytes(out)


def sentences(random, count: int, words: int) -> list[str]:
    known = ["".join(map(chr, random.integers(97, 123, random.integers(2, 10)))) for _ in range(2000)]
    return [" ".join(random.choice(known, words)) for _ in range(count)]


def test_edit_distance_equals_the_full_table():
    random = np.random.default_rng(1)
    for _ in range(200):
        item, text = (bytes(random.integers(97, 100, random.integers(1, n)).tolist()) for n in (12, 40))
        assert edit_distance_within(item, text) == plain_distance(item, text)


def test_recall_of_passages_with_all_edits_allowed():
    random = np.random.default_rng(2)
    texts = sentences(random, 300, 40)
    items = Items(list(enumerate(texts)))
    around = sentences(random, 300, 60)
    documents = []
    for text, other in zip(texts, around):
        changed = edited(random, text.encode(), int(EDIT_SHARE * len(text))).decode()
        documents.append(f"{other} {changed} {other}")
    found = leaks_of(documents, items)
    assert sum(any(leak["item"] == i for leak in leaks) for i, leaks in enumerate(found)) >= 297
    assert all(leak["item"] == i for i, leaks in enumerate(found) for leak in leaks)
    assert leaks_of(around, items) == [[] for _ in around]


def test_exact_copies_and_odd_texts():
    texts = ["Short one", "a", "天地玄黄宇宙洪荒日月盈昃辰宿列张", "one two three four five six seven eight nine ten"]
    items = Items(list(enumerate(texts)))
    documents = [None, "", "x", f"寒来{texts[2]}暑往", f"  {texts[3].upper()}  "]
    found = [[leak["item"] for leak in leaks if leak["item"] > 1] for leaks in leaks_of(documents, items)]
    assert found == [[], [], [], [2], [3]]
    assert leaks_of(["x"], Items([])) == [[]]
