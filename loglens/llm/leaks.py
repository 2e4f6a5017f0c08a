"""Passages of benchmark items inside documents, found despite small edits.

A window of a text as long as an item takes random walks over its bytes (the embedding
of Chakraborty, Goldenberg and Koucky), which turn a small edit distance into a small
Hamming distance.  Hashes of a few sampled steps then meet those of the item.  Several
independent walks, each sampled many times, reach the wanted recall.  Every window that
meets its item is confirmed by exact edit distance, unless it lacks more short runs of
the item's bytes than the edits allowed can change.

Windows are placed by pieces of the items.  An item is cut into two more pieces than the
edits allowed.  An edit changes one piece at most, so at least two stay intact, shifted
against each other by no more bytes than there are edits.  Only places where two pieces
stand that way can hold the item, in scripts with or without spaces between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits allowed, as a share of the item's bytes.
EDIT_SHARE = 0.1
#: Independent random walks, samples of each, and steps in a sample; together they find at
#: least 99 of 100 passages that have as many edits as are allowed.
WALKS, SAMPLES, SAMPLED_STEPS = 8, 16, 2
#: Bytes of items held by a task at once; larger benchmarks are searched block by block.
BLOCK_BYTES = 8_000_000
#: Bytes in a gram; an edit changes at most so many grams of an item.
GRAM_BYTES = 4
#: Most bytes of a piece that are compared when pieces are looked up.
PIECE_BYTES = 8
_CHUNK_BYTES = 1_000_000
_CHUNK_PLACES = 1_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Stands for place 0 where an item's number and a place share one integer; items may start before a text.
_ORIGIN = 1 << 31
_RESULT = "array<struct<item:long,edits:int>>"
_TYPE = pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int32())]))


def normal_words(text: str) -> list[bytes]:
    """Words in lower case; texts are compared with single spaces between them."""
    return text.lower().encode().split()


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Least number of edits that turn ``item`` into some substring of ``text``."""
    masks: dict[int, int] = {}
    for i, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, score = full, 0, len(item)
    best = score
    for byte in text:
        equal = masks.get(byte, 0)
        across = ((equal & rises) + rises ^ rises) | equal
        up, down = falls | (full & ~(across | rises)), rises & across
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = up << 1, down << 1
        kept = equal | falls
        rises, falls = full & (down | ~(kept | up)), up & kept & full
    return best


def grams(data: bytes) -> np.ndarray:
    """Every run of ``GRAM_BYTES`` bytes in ``data``, as a number."""
    count = max(0, len(data) - GRAM_BYTES + 1)
    values = np.frombuffer(data, np.uint8).astype(np.uint32)
    return sum((values[i : i + count] << np.uint32(8 * i) for i in range(GRAM_BYTES)), np.zeros(count, np.uint32))


class Pieces:
    """Pieces of one size, with the places where their items would start."""

    def __init__(self, size: int, values: list[int], starts: list[int]):
        self.mask = np.uint64((1 << 8 * size) - 1)
        found = np.array(values, np.uint64)
        order = np.argsort(found, kind="stable")
        self.values, self.starts = found[order], np.array(starts, np.int64)[order]
        bits = (16 * len(values)).bit_length()
        self.shift = np.uint64(64 - bits)
        self.known = np.zeros(1 << bits, bool)
        self.known[found * _MIX >> self.shift] = True

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of items, and the place in the text of the piece that tells each."""
        values = runs & self.mask
        at = np.flatnonzero(self.known[values * _MIX >> self.shift])
        low = np.searchsorted(self.values, values[at], "left")
        counts = np.searchsorted(self.values, values[at], "right") - low
        at = np.repeat(at, counts)
        which = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(at))
        return self.starts[which] + at, at


class Items:
    """Benchmark items with the pieces that find them."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.items = [(i, b" ".join(normal_words(text))) for i, text in items]
        self.items = [(i, data) for i, data in self.items if data]
        self.allowed = [int(edit_share * len(data)) for _, data in self.items]
        self.edits = np.array(self.allowed, np.int64)
        self.grams = [grams(data) for _, data in self.items]
        pieces: dict[int, tuple[list[int], list[int]]] = {}
        for number, ((_, data), edits) in enumerate(zip(self.items, self.allowed)):
            step = max(1, len(data) // (edits + 2))
            size = min(PIECE_BYTES, step)
            values, starts = pieces.setdefault(size, ([], []))
            for i in range(edits + 2):
                place = min(i * step, len(data) - size)
                values.append(int.from_bytes(data[place : place + size], "little"))
                starts.append((number << 32) + _ORIGIN - place)
        self.pieces = [Pieces(size, *found) for size, found in pieces.items()]
        random = np.random.default_rng(20)
        longest = max((len(data) for _, data in self.items), default=0)
        self.moves = random.integers(0, 2, (2 * longest, WALKS, 256), dtype=np.int8)
        self.samples = random.random((WALKS, SAMPLES, SAMPLED_STEPS))
        self.hashes = np.zeros((len(self.items), WALKS, SAMPLES, SAMPLED_STEPS), np.uint8)
        order = np.argsort([len(data) for _, data in self.items], kind="stable")
        for at in range(0, len(order), _CHUNK_PLACES):  # items of like length walk together
            part = order[at : at + _CHUNK_PLACES]
            self.hashes[part] = self.walked([self.items[i][1] for i in part], part)

    def walked(self, windows: list[bytes], numbers: np.ndarray) -> np.ndarray:
        """Bytes read at the sampled steps of every walk over windows as long as the items of ``numbers``."""
        lengths = np.array([len(self.items[i][1]) for i in numbers], np.int64)
        width = int(lengths.max(initial=0)) + 1
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in windows), np.uint8)
        at = np.repeat(np.arange(len(windows))[:, None] * width, WALKS, axis=1)
        ends, walks = at + width - 1, np.arange(WALKS)
        seen = np.zeros((2 * width, len(windows), WALKS), np.uint8)
        for step in range(2 * width - 2):
            seen[step] = text[at]
            at = np.minimum(at + self.moves[step][walks, seen[step]], ends)
        steps = (self.samples * 2 * lengths[:, None, None, None]).astype(np.int64)
        return seen[steps, np.arange(len(windows))[:, None, None, None], walks[:, None, None]]

    def meet(self, windows: list[bytes], numbers: np.ndarray) -> np.ndarray:
        """Whether each window shares a whole sample with its item."""
        return (self.walked(windows, numbers) == self.hashes[numbers]).all(axis=3).any(axis=(1, 2))

    def places(self, text: bytes, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Where items may stand in joined texts that end at ``ends``: text, item number, first and last start."""
        runs = np.frombuffer(text + bytes(7), np.uint8).astype(np.uint64)
        for size in (1, 2, 4):
            runs = runs[:-size] | runs[size:] << np.uint64(8 * size)
        found = [pieces.find(runs) for pieces in self.pieces]
        if not found:
            return
        placed, at = (np.concatenate(x) for x in zip(*found))
        owner = np.searchsorted(ends, at, "right")
        order = np.lexsort((placed, owner))
        placed, owner = placed[order], owner[order]
        number = placed >> 32
        near = (number[1:] == number[:-1]) & (owner[1:] == owner[:-1]) & (np.diff(placed) <= self.edits[number[1:]])
        edges = np.diff(np.concatenate([[0], near, [0]]).astype(np.int8))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        starts = (placed & 0xFFFFFFFF) - _ORIGIN
        yield from zip(owner[first].tolist(), number[first].tolist(), starts[first].tolist(), starts[last].tolist())

    def may_hold(self, text: bytes, number: int) -> bool:
        """Whether ``text`` has enough grams of an item to hold it within the edits allowed."""
        own, near = self.grams[number], np.sort(grams(text))
        places = np.searchsorted(near, own)
        found = np.count_nonzero(np.append(near, ~near[-1:])[places] == own) if len(near) else 0
        return len(own) - found <= GRAM_BYTES * self.allowed[number]


def leaks_of(texts: list[str | None], items: Items) -> list[list[dict]]:
    """Items found in each text, with the least number of edits."""
    out: list[list[dict]] = []
    data: list[bytes] = []
    size = 0
    for text in texts:
        data.append(b" ".join(normal_words(text or "")))
        size += len(data[-1])
        if size >= _CHUNK_BYTES:
            out += _leaks_of_chunk(data, items)
            data, size = [], 0
    return out + _leaks_of_chunk(data, items)


def _leaks_of_chunk(data: list[bytes], items: Items) -> list[list[dict]]:
    best: list[dict[int, int]] = [{} for _ in data]
    # No piece holds a line break, so none reaches from one text into the next.
    ends = np.cumsum([len(d) + 1 for d in data])
    places = items.places(b"\n".join(data), ends)
    while part := list(islice(places, _CHUNK_PLACES)):
        for text, number, first, last in _met(part, data, ends, items):
            (item, wanted), allowed = items.items[number], items.allowed[number]
            if best[text].get(item, allowed + 1) == 0:
                continue
            near = data[text][max(0, first - allowed) : max(0, last + len(wanted) + allowed)]
            if not items.may_hold(near, number):
                continue
            edits = edit_distance_within(wanted, near)
            if edits <= allowed:
                best[text][item] = min(edits, best[text].get(item, edits))
    return [[{"item": i, "edits": e} for i, e in sorted(found.items())] for found in best]


def _met(places: list[tuple], data: list[bytes], ends: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Those of ``places`` with a window that meets its item, with starts counted within the text."""
    windows, numbers, owner, found = [], [], [], []
    for text, number, first, last in places:
        shift = int(ends[text]) - len(data[text]) - 1
        first, last = first - shift, last - shift
        for start in {first, (first + last) // 2, last}:
            start = max(0, start)
            windows.append(data[text][start : start + len(items.items[number][1])])
            numbers.append(number)
            owner.append(len(found))
        found.append((text, number, first, last))
    met = np.unique(np.array(owner)[items.meet(windows, np.array(numbers))])
    yield from (found[i] for i in met.tolist())


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items of ``benchmark`` (item_id, text) in blocks of bounded size; nulls are left out."""
    rows = benchmark.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        yield Items(sorted((r["item_id"], r["text"]) for r in part.toLocalIterator()))


def find_leaks(text: Column, benchmark: DataFrame) -> Column:
    """Benchmark items that each whole text contains: ``array<struct<item, edits>>``.

    Case and white space do not count.  A null or empty text holds no item, an
    empty benchmark is found nowhere, and each item is listed once.
    """
    return F.concat(*(_search(text, items, benchmark) for items in item_blocks(benchmark)))


def _search(text: Column, items: Items, benchmark: DataFrame) -> Column:
    shared = benchmark.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(leaks_of(batch.to_pylist(), shared.value), _TYPE)

    return F.arrow_udf(search, _RESULT)(text)
