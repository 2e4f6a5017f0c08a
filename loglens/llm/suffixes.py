"""Removal of byte strings that occur more than once in a corpus.

Any two equal strings of 200 bytes hold an equal shorter string at the same
place, picked by content alone (the least hash of each run of neighbours).
Such anchors are counted first; only the surroundings of repeated ones travel
on.  There, the text after and before each anchor is put in suffix order by
deep-shallow sorting: multikey quicksort compares the first bytes, and blind
tries order what still agrees after them.  Neighbours' common prefixes then tell,
for every string around an anchor, whether it occurs elsewhere.

A passage may stand in a large part of all texts.  So each task first settles
what it sees twice itself, and passes on one witness of it for the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import kept
from loglens.llm.vocabulary import ByteHashes

#: Length of the strings that may occur only once.
STRING_BYTES = 200
#: Neighbouring places of which one is an anchor, and the length of an anchor's own string.
PLACES = 64
ANCHOR_BYTES = STRING_BYTES - PLACES + 1
#: Bytes on each side of an anchor that belong to some string around it.
SIDE = PLACES - 1
#: Text whose anchors are grouped by one task.
BUCKET_BYTES = 4_000_000
#: Bytes of anchors that a task gathers before it deals them out.
RECORD_BYTES = 8_000_000
#: Places of a long text worked on at once.
STRETCH = 1_000_000
#: Bytes compared before blind tries take over.
SHALLOW = 16


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of anchors in one text, and the hashes of their strings."""
    count = len(data) - ANCHOR_BYTES + 1
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for at in range(0, count if len(data) >= STRING_BYTES else 0, STRETCH):
        # Neighbours on both sides have a say in what is an anchor.
        first, last = max(0, at - SIDE), min(count, at + STRETCH + SIDE)
        places, hashes = _anchors(data[first : last + ANCHOR_BYTES - 1])
        own = (places + first >= at) & (places + first < at + STRETCH)
        found.append((places[own] + first, hashes[own]))
    places, hashes = zip(*found)
    return np.concatenate(places), np.concatenate(hashes)


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = ByteHashes(data)(starts, starts + ANCHOR_BYTES)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    # The least hash of each run of PLACES neighbours, by doubling the run.
    least, width = hashes, 1
    while width < PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    # A place is an anchor when its hash is the least of some run that holds it, so the greatest of their leasts.
    edge = np.zeros(PLACES - 1, np.uint64)
    most, width = np.concatenate([edge, least, edge]), 1
    while width < PLACES:
        most = np.maximum(most[:-width], most[width:])
        width *= 2
    places = np.flatnonzero(hashes == most)
    return places, hashes[places]


class BlindTrie:
    """Orders strings of one length, looking only at bytes where branches part."""

    def __init__(self, first: bytes):
        self.root: list | bytes = first

    def add(self, string: bytes) -> None:
        node = self.root
        while not isinstance(node, bytes):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        common = common_prefix(node, string)
        if common == len(string):
            return
        above, key, at = None, None, self.root
        while not isinstance(at, bytes) and at[0] < common:
            above, key = at, string[at[0]]
            at = at[1][key]
        if not isinstance(at, bytes) and at[0] == common:
            at[1][string[common]] = string
            return
        branch = [common, {node[common]: at, string[common]: string}]
        if above is None:
            self.root = branch
        else:
            above[1][key] = branch

    def __iter__(self) -> Iterator[bytes]:
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if isinstance(node, bytes):
                yield node
            else:
                waiting += [node[1][key] for key in sorted(node[1], reverse=True)]


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that ``a`` and ``b`` share."""
    apart = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return len(a) - (apart.bit_length() + 7) // 8


def suffix_order(strings: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``strings`` within each group, and the bytes each shares with the one before it.

    ``group`` rises; the first row of a group shares -1.
    """
    words = np.ascontiguousarray(strings[:, :SHALLOW]).view(">u8").astype(np.uint64)
    order, rank = np.arange(len(strings)), group.copy()
    for word in words.T:  # multikey quicksort, eight bytes at a time, within what is equal so far
        order = order[np.lexsort((word[order], rank[order]))]
        apart = (np.diff(rank[order]) != 0) | (np.diff(word[order]) != 0)
        rank[order] = np.cumsum(np.append(0, apart)) if len(order) else rank
    cuts = np.flatnonzero(np.append(True, np.diff(rank[order]) != 0)) if len(order) else order
    for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)]):
        if end - start > 1:
            own = order[start:end]
            same: dict[bytes, list[int]] = {}
            for row, string in zip(own.tolist(), strings[own]):
                same.setdefault(string.tobytes(), []).append(row)
            if len(same) > 1:
                rest = iter(same)
                trie = BlindTrie(next(rest))
                for string in rest:
                    trie.add(string)
                order[start:end] = [row for string in trie for row in same[string]]
    ordered = strings[order]
    equal = ordered[1:] == ordered[:-1]
    shared = np.where(equal.all(axis=1), strings.shape[1], equal.argmin(axis=1))
    shared[np.diff(group[order]) != 0] = -1
    return order, np.append(-1, shared)[: len(order)]


def repeated_around(
    before: np.ndarray, after: np.ndarray, group: np.ndarray, room: np.ndarray, rest: np.ndarray
) -> np.ndarray:
    """For anchors with equal strings (a group) and their surroundings, which of the strings
    that start 0, 1, ... bytes before each anchor occur around another anchor.

    ``room`` and ``rest`` count the bytes its text has before and after each anchor's string.
    """
    left, left_shared = suffix_order(before[:, ::-1], group)
    right, right_shared = suffix_order(after, group)
    out = np.zeros((len(group), PLACES), bool)
    left_class, right_class = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
    for back in range(PLACES):
        left_class[left] = np.cumsum(left_shared < back)
        right_class[right] = np.cumsum(right_shared < SIDE - back)
        inside = np.flatnonzero((room >= back) & (rest >= SIDE - back))
        both = left_class[inside] * (len(group) + 1) + right_class[inside]
        _, place, times = np.unique(both, return_inverse=True, return_counts=True)
        out[inside, back] = times[place] > 1
    return out


def _by_document(doc: np.ndarray, values: np.ndarray, name: str) -> pa.Table:
    """One row per document with the bytes of its rows of ``values``."""
    order = np.argsort(doc, kind="stable")
    doc, values = doc[order], values[order]
    cuts = np.flatnonzero(np.append(True, np.diff(doc) != 0)[: len(doc)])
    ends = [*cuts[1:].tolist(), len(doc)]
    packed = [values[a:b].tobytes() for a, b in zip(cuts.tolist(), ends)]
    return pa.table({"key": pa.array(doc[cuts], pa.int64()), name: pa.array(packed, pa.binary())})


def _records(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in table["records"].to_pylist()])


def _repeated(table: pa.Table) -> pa.Table:
    """Anchors of one bucket whose string occurs more than once, per document."""
    found = _records(table, _ANCHOR)
    settled = found["state"] == SETTLED
    rest = found[~settled]
    _, which, times = np.unique(rest["hash"], return_inverse=True, return_counts=True)
    found = np.concatenate([found[settled], rest[(times[which] > 1) & (rest["state"] == OPEN)]])
    return _by_document(found["doc"], found["place"], "places")


def _covered(table: pa.Table) -> pa.Table:
    """Stretches of text around the anchors of one bucket that occur elsewhere, per document."""
    found = _records(table, _SURROUNDED)
    settled = found[found["state"] == SETTLED]
    found = found[found["state"] != SETTLED]
    found = found[np.argsort(found["hash"], kind="stable")]
    group = np.cumsum(np.append(0, np.diff(found["hash"]) != 0))[: len(found)]
    place = found["place"].astype(np.int64)
    rest = found["size"] - place - ANCHOR_BYTES
    again = repeated_around(found["before"], found["after"], group, place, rest)
    # Strings around one anchor overlap, so they cover one stretch.
    has = again.any(axis=1) & (found["state"] == OPEN)
    first = place[has] - (SIDE - again[has, ::-1].argmax(axis=1))
    last = place[has] - again[has].argmax(axis=1) + STRING_BYTES
    doc = np.concatenate([found["doc"][has], settled["doc"]])
    whole = settled["place"].astype(np.int64)
    first, last = np.concatenate([first, whole - SIDE]), np.concatenate([last, whole + STRING_BYTES])
    return _by_document(doc, np.stack([first, last], axis=1), "spans")


#: States of a record: still to be judged, there only to be seen by others, known to repeat.
OPEN, WITNESS, SETTLED = range(3)
_ANCHOR = np.dtype([("hash", np.uint64), ("doc", np.int64), ("place", np.int32), ("state", np.uint8)])
_SURROUNDED = np.dtype([*_ANCHOR.descr, ("size", np.int32), ("before", np.uint8, SIDE), ("after", np.uint8, SIDE)])


def _surroundings(key: int, data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Records of the anchors at ``places`` of one text, with the bytes on both sides."""
    first, last = places[0] - SIDE, places[-1] + ANCHOR_BYTES + SIDE
    near = np.pad(data[max(0, first) : last], (max(0, -first), max(0, last - len(data))))
    at = places - first
    own = np.zeros(len(places), _SURROUNDED)
    own["hash"] = ByteHashes(near)(at, at + ANCHOR_BYTES)
    own["doc"], own["place"], own["size"] = key, places, len(data)
    own["before"] = near[(at - SIDE)[:, None] + np.arange(SIDE)]
    own["after"] = near[(at + ANCHOR_BYTES)[:, None] + np.arange(SIDE)]
    return own


def _without(data: memoryview, spans: np.ndarray) -> tuple[int, int, int, bytes]:
    """Size of a text, bytes and runs removed with ``spans`` (first, end), and what is left."""
    first, last = spans[np.argsort(spans[:, 0], kind="stable")].T
    last = np.maximum.accumulate(last)
    apart = first[1:] > last[:-1]
    starts = first[np.append(True, apart)[: len(first)]]
    ends = last[np.append(apart, True)[: len(last)]]
    rest = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)]))
    return len(data), len(data) - len(rest), len(starts), rest


def _same_anchor(found: np.ndarray) -> np.ndarray:
    return found["hash"]


def _same_surroundings(found: np.ndarray) -> np.ndarray:
    """Equal numbers for anchors with equal bytes all around; each one near an end of its text has its own."""
    number = np.ascontiguousarray(found["hash"]).view(np.uint8).reshape(-1, 8)
    around = np.concatenate([number, found["before"], found["after"]], axis=1)
    _, which = np.unique(around.view(f"V{around.shape[1]}").ravel(), return_inverse=True)
    inside = (found["place"] >= SIDE) & (found["size"] - found["place"] >= STRING_BYTES)
    return np.where(inside, which, -1 - np.arange(len(found)))


def _settled(found: np.ndarray, same: np.ndarray) -> np.ndarray:
    """``found`` with those settled whose number in ``same`` occurs twice, and a witness of each such number.

    Settled records have no bytes left to compare, and go to buckets by document.
    """
    _, first, which, times = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
    witnesses = found[first[times > 1]]
    witnesses["state"] = WITNESS
    again = times[which] > 1
    done = np.zeros(int(again.sum()), found.dtype)
    done["doc"], done["place"], done["state"] = found["doc"][again], found["place"][again], SETTLED
    done["hash"] = (done["doc"].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return np.concatenate([found[~again], witnesses, done])


def _dealt(
    records: Iterator[np.ndarray], buckets: int, same: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Records by bucket of their hash, a few megabytes at a time, one row for each bucket.

    ``same`` numbers records; those with equal numbers repeat each other.
    """
    waiting, size = [], 0
    for found in records:
        waiting.append(found)
        size += found.nbytes
        if size >= RECORD_BYTES:
            found = np.concatenate(waiting)
            yield _by_bucket(_settled(found, same(found)), buckets)
            waiting, size = [], 0
    if size:
        found = np.concatenate(waiting)
        yield _by_bucket(_settled(found, same(found)), buckets)


def _by_bucket(found: np.ndarray, buckets: int) -> pa.RecordBatch:
    bucket = (found["hash"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    used, cuts = np.unique(bucket[order], return_index=True)
    packed = [found[part].tobytes() for part in np.split(order, cuts[1:])]
    return pa.record_batch({"bucket": pa.array(used.astype(np.int64)), "records": pa.array(packed, pa.binary())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text of ``docs`` (doc_id, text) without the bytes of strings that occur twice.

    A byte goes when any string of ``STRING_BYTES`` bytes over it also starts
    elsewhere, in the same text or another; all strings are judged before
    anything is removed.  Returns doc_id, n_bytes, n_removed, n_spans and
    ``kept``, the bytes left, which may cut a character.  A null text counts as
    empty, and texts shorter than the string stay whole.  Rows that repeat a
    ``doc_id``, or have none, count as texts of their own.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    data = docs.select(F.col("doc_id").cast("long"), text.alias("data"))
    total = data.agg(
        F.sum(F.octet_length("data")).alias("size"), F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")
    ).first()
    ids = None
    if total["rows"] == total["ids"]:
        # No key is null here; saying so keeps both joins' shuffle of the texts the same.
        data = data.withColumnRenamed("doc_id", "key").filter("key IS NOT NULL")
    else:
        ids = kept(data.withColumn("key", F.monotonically_increasing_id()))
        data = ids.select("key", "data")
    buckets = 1 + (total["size"] or 0) // BUCKET_BYTES

    def picked_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["data"]):
                places, hashes = anchors(np.frombuffer(text.as_buffer(), np.uint8))
                own = np.zeros(len(places), _ANCHOR)
                own["hash"], own["doc"], own["place"] = hashes, key, places
                yield own

    def surrounded(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for key, text, packed in zip(batch["key"].to_pylist(), batch["data"], batch["all_places"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                places = np.sort(np.concatenate([np.frombuffer(p, np.int32) for p in packed.as_py()])).astype(np.int64)
                for part in np.split(places, np.flatnonzero(np.diff(places // STRETCH)) + 1):
                    yield _surroundings(key, data, part)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _dealt(picked_anchors(batches), buckets, _same_anchor)

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _dealt(surrounded(batches), buckets, _same_surroundings)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                _without(memoryview(text.as_buffer()), np.frombuffer(b"".join(spans or ()), np.int64).reshape(-1, 2))
                for text, spans in zip(batch["data"], batch["all_spans"].to_pylist())
            ]
            if out:
                columns = [pa.array(c) for c in zip(*out)]
                yield pa.record_batch([batch["key"], *columns], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    picked = data.mapInArrow(pick, "bucket long, records binary")
    repeated = picked.groupBy("bucket").applyInArrow(_repeated, "key long, places binary")
    places = repeated.groupBy("key").agg(F.collect_list("places").alias("all_places"))
    near = data.join(places, "key").mapInArrow(surround, "bucket long, records binary")
    spans = near.groupBy("bucket").applyInArrow(_covered, "key long, spans binary")
    spans = spans.groupBy("key").agg(F.collect_list("spans").alias("all_spans"))
    # Both joins read the same columns of the texts, so these are shuffled once.
    left = data.join(spans, "key", "left").mapInArrow(
        cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return left.withColumnRenamed("key", "doc_id") if ids is None else ids.select("key", "doc_id").join(left, "key").drop("key")
