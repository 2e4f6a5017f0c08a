"""Subword vocabularies read from SentencePiece model files, and lattices of their pieces.

A lattice holds every way to spell a unit (a short run of bytes) in pieces.
Many distinct units are worked on at once: the loops below run over positions,
and each step is one array operation over all units that reach the position.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import numpy as np

#: The mark that stands for a space in a vocabulary file.
SPACE_MARK = "▁"
#: Pieces with more bytes than this are left out; shorter ones spell the same text.
LONGEST_PIECE = 16
#: Longest unit in bytes; longer words are cut.
LONGEST_UNIT = 48

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base², ... modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_BACK = powers(_INVERSE, LONGEST_UNIT + 1)


class ByteHashes:
    """64-bit hashes of any stretch of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.back = powers(_INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (a space is a space), with ids and log weights.

    Every single byte is a piece, so every text can be spelled.
    """

    pieces: list[bytes]
    ids: np.ndarray
    log_weights: np.ndarray

    def meanings(self) -> dict[int, bytes]:
        """What each id decodes to."""
        return dict(zip(self.ids.tolist(), self.pieces))


def read_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a vocabulary with byte pieces; the default file is ``$TOKENIZER_DIR/piece_bpe_32k.model``.

    Scores of a unigram model are log probabilities and used as they are.  A
    merge-based model scores its pieces by rank (0, -1, -2, ...) instead; there
    a piece weighs one over its rank plus two, scaled to sum to one.  Byte
    pieces weigh less than any other, so they only spell what nothing else can.
    """
    import sentencepiece

    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found: dict[bytes, tuple[int, float]] = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
        if len(piece) <= LONGEST_PIECE and not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        ):
            found[piece] = i, model.get_score(i)
    if all(score == int(score) for _, score in found.values()):
        total = sum(1 / (2 - score) for _, score in found.values())
        found = {p: (i, -math.log((2 - score) * total)) for p, (i, score) in found.items()}
    least = min(score for _, score in found.values()) - math.log(256)
    for b in range(256):
        name = f"<0x{b:02X}>"
        if model.id_to_piece(model.piece_to_id(name)) != name:
            raise ValueError(f"{model_file} has no piece for byte {b}")
        found.setdefault(bytes([b]), (model.piece_to_id(name), least))
    ids, weights = zip(*found.values())
    return Vocabulary(list(found), np.array(ids, np.int32), np.array(weights, np.float32))


class Lattices:
    """Builds the lattices of many units under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        data = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
        ends = np.cumsum([len(p) for p in vocabulary.pieces])
        starts = np.concatenate([[0], ends[:-1]])
        keys = ByteHashes(data)(starts, ends)
        self.keys, self.ids, self.log_weights = keys, vocabulary.ids, vocabulary.log_weights
        # Each table takes the pieces whose slot is free there; the next one takes the rest.
        self.tables: list[tuple[np.uint64, np.ndarray]] = []
        left = np.arange(len(keys))
        while len(left):
            factor = powers(_INVERSE, len(self.tables) + 1)[-1]
            table = np.full(1 << 18, -1, np.int32)
            slots = _slots(keys[left], factor)
            table[slots] = left
            self.tables.append((factor, table))
            left = left[table[slots] != left]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are pieces, in order, and the place of each such piece."""
        places = np.full(len(keys), -1, np.int32)
        open_, wanted = None, keys
        for factor, table in self.tables:
            found = table[_slots(wanted, factor)]
            taken = np.flatnonzero(found >= 0)
            right = self.keys[found[taken]] == wanted[taken]
            hits = taken[right] if open_ is None else open_[taken[right]]
            places[hits] = found[taken[right]]
            open_ = taken[~right] if open_ is None else open_[taken[~right]]
            wanted = keys[open_]
        who = np.flatnonzero(places >= 0)
        return who, places[who]

    def edges(self, prefixes: list[np.ndarray], end: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Units with a piece of ``length`` bytes that ends at ``end``, and the piece's place.

        ``prefixes[i]`` has the hashes of the units' first i bytes, longest units first.
        """
        count = len(prefixes[end])
        return self.find((prefixes[end] - prefixes[end - length][:count]) * _BACK[end - length])


def _slots(keys: np.ndarray, factor: np.uint64) -> np.ndarray:
    return ((keys * factor) >> np.uint64(46)).astype(np.int64)


def prefix_hashes(hashes: ByteHashes, starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first 0, 1, 2, ... bytes of units that are sorted by falling length."""
    reach = np.searchsorted(-lengths, -np.arange(1, int(lengths[0]) + 1 if len(lengths) else 1), side="right")
    return [np.zeros(len(starts), np.uint64)] + [hashes(starts[:n], starts[:n] + i) for i, n in enumerate(reach, 1)]
