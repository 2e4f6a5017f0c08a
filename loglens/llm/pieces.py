"""Sampled subword segmentation and its exact inverse.

A text is cut into units: a word with the space before it, a line end, a spare
space.  All ways to spell a unit in vocabulary pieces form a lattice.  Forward
filtering sums the weight of all paths to each position; backward sampling then
draws one path piece by piece from the end, each piece with its exact
conditional probability.  The draws are a hash of the row's key, the unit's
place in the text and the step, so a row is always segmented alike, whichever
task or retry works on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loglens.llm.vocabulary import LONGEST_PIECE, LONGEST_UNIT, ByteHashes, Lattices, Vocabulary, prefix_hashes

#: Bytes of text sampled at once.
CHUNK_BYTES = 1_500_000
_SPACE, _LINE_END = 32, 10
_LIFT = 1e4


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def cut_units(data: np.ndarray) -> np.ndarray:
    """Where the units of one text's bytes start."""
    first = (data == _SPACE) | (data == _LINE_END)
    first[1:] |= data[:-1] == _LINE_END
    first[:1] = True
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(data))
    if len(lengths) and lengths.max() > LONGEST_UNIT:
        parts = -(-lengths // LONGEST_UNIT)
        steps = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + steps * LONGEST_UNIT
    return starts


def _filtered(lattices: Lattices, prefixes: list[np.ndarray]):
    """Forward-filter units.

    Returns, for the pieces that may end at each state (position, unit): the
    running share of the state's weight, the piece's id and its length; then
    where the pieces of each state start, and each position's first state.
    """
    # Weights are raised by a constant factor per byte, which keeps whole units in range.
    weights = np.exp(lattices.log_weights.astype(np.float64))
    totals = [np.ones(len(prefixes[0]))]
    shares, ids, lengths, pieces_per_state = [np.zeros(0)], [np.zeros(0, np.int32)], [np.zeros(0, np.int8)], []
    for end in range(1, len(prefixes)):
        total = np.zeros(len(prefixes[end]))
        found = []
        for length in range(1, min(end, LONGEST_PIECE) + 1):
            who, places = lattices.edges(prefixes, end, length)
            total[who] += totals[end - length][who] * weights[places] * _LIFT**length
            found.append((who, total[who], lattices.ids[places], np.full(len(who), length, np.int8)))
        totals.append(total)
        who = np.concatenate([f[0] for f in found])
        order = np.argsort(who, kind="stable")
        who = who[order]
        shares.append(np.concatenate([f[1] for f in found])[order] / total[who])
        ids.append(np.concatenate([f[2] for f in found])[order])
        lengths.append(np.concatenate([f[3] for f in found])[order])
        pieces_per_state.append(np.bincount(who, minlength=len(total)))
    states = np.cumsum([0, *map(len, pieces_per_state)])
    starts = np.cumsum(np.concatenate([[0], *pieces_per_state]))
    return *(np.concatenate(x) for x in (shares, ids, lengths)), starts, states


def sample_pieces(data: np.ndarray, starts: np.ndarray, seeds: np.ndarray, lattices: Lattices):
    """Draw pieces for every unit of ``data``: all ids in text order, and their count per unit."""
    lengths = np.diff(starts, append=len(data))
    hashes = ByteHashes(data)
    _, firsts, numbers = np.unique(hashes(starts, starts + lengths), return_index=True, return_inverse=True)
    order = np.argsort(-lengths[firsts], kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    kinds = firsts[order]
    shares, ids, sizes, first, states = _filtered(lattices, prefix_hashes(hashes, starts[kinds], lengths[kinds]))

    unit, end, who = rank[numbers], lengths.copy(), np.arange(len(starts))
    steps, counts = [], np.zeros(len(starts), np.int64)
    while len(who):
        edge = first[states[end - 1] + unit]
        draw = (_mix(seeds[who] + np.uint64(len(steps) + 1)) >> np.uint64(11)).astype(np.float64) / 2**53
        later = np.flatnonzero(shares[edge] <= draw)
        while len(later):
            edge[later] += 1
            later = later[shares[edge[later]] <= draw[later]]
        steps.append((who, ids[edge]))
        counts[who] += 1
        end = end - sizes[edge]
        going = end > 0
        unit, end, who = unit[going], end[going], who[going]
    after = np.cumsum(counts)
    out = np.empty(int(counts.sum()), np.int32)
    for step, (who, drawn) in enumerate(steps):
        out[after[who] - 1 - step] = drawn
    return out, counts


def encode_sampled(text: Column, key: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of each whole text, sampled by ``key`` (a 64-bit integer).

    A null text gives null and an empty one no pieces; a null key counts as 0.
    Equal keys with equal texts give equal pieces.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattices = Lattices(shared.value)
        for batch, keys in batches:
            seeds = _mix(keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            for start, stop in _stretches(batch):
                texts = batch[start:stop]
                values, lengths = _encode(texts, seeds[start:stop], lattices)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=texts.is_null())

    return F.arrow_udf(encode, "array<int>")(text, F.coalesce(key.cast("long"), F.lit(0).cast("long")))


def _stretches(texts: pa.Array) -> list[tuple[int, int]]:
    """Rows from and to, for stretches of about ``CHUNK_BYTES``, so that little output waits in a task."""
    number = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    return list(zip(cuts, cuts[1:]))


def _encode(texts: pa.Array, seeds: np.ndarray, lattices: Lattices) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts in a row, and their count per text."""
    values, lengths = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
    waiting: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []
    size = 0

    def flush() -> None:
        shift, starts = 0, []
        for _, data, own, _ in waiting:
            starts.append(own + shift)
            shift += len(data)
        data = np.concatenate([w[1] for w in waiting])
        drawn, counts = sample_pieces(data, np.concatenate(starts), np.concatenate([w[3] for w in waiting]), lattices)
        values.append(drawn)
        np.add.at(lengths, np.repeat([w[0] for w in waiting], [len(w[2]) for w in waiting]), counts)
        waiting.clear()

    for i, text in enumerate(texts):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        starts = cut_units(data)
        places = _mix(np.arange(len(starts), dtype=np.uint64) + seeds[i])
        for at in range(0, len(starts), CHUNK_BYTES // 8):
            own = slice(at, at + CHUNK_BYTES // 8)
            stop = starts[own.stop] if own.stop < len(starts) else len(data)
            part = data[starts[at] : stop]
            waiting.append((i, part, starts[own] - starts[at], places[own]))
            size += len(part)
            if size >= CHUNK_BYTES:
                flush()
                size = 0
    if waiting:
        flush()
    return np.concatenate(values), lengths


def decode(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text that piece ids spell, exactly as it was encoded; null for null."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(vocabulary.meanings())

    def spell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        meaning = shared.value.__getitem__
        for batch in batches:
            rows = (row.values.to_numpy().tolist() if row.is_valid else None for row in batch)
            yield pa.array([None if r is None else b"".join(map(meaning, r)).decode() for r in rows], pa.string())

    return F.arrow_udf(spell, "string")(pieces)
