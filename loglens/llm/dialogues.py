"""Repair of conversations whose turns are missing, blank, repeated, cut off or mislabelled.

A good conversation is one optional system turn, then pairs of a user's and an
assistant's turn.  The cheapest edits that make it so are found as a shortest
path: nodes are (rows read, turns inserted, role last kept), edges are edits.
A path's weight is one whole number.  Its high digits hold the cost, its low
digits one letter per edit in order, with zeros after the last, so the smallest
number is the cheapest path and, among equals, the first in ASCII order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Edits: keep a row, change its role, delete it, insert an empty turn.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: What a truncated row costs in addition unless it is deleted.
TRUNCATED_COST = 5
SPACE = " \t\n\v\f\r"

# Role initial last kept and the next one, for all steps that a good conversation allows.
_STEPS = {"s": "s", "u": "u", "su": "u", "au": "u", "ua": "a"}
_COMPLETE = ("", "a")
_PAIRS = ("su", "ua", "au")

# Layout of a weight, from the lowest bit: letters of three bits each, the rank of the letters
# before them, the cost.
_DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
_WIDTH = 96
_FLUSH = 64
_LETTER_BITS = 3 * _WIDTH
_COST_AT = _LETTER_BITS + 8

_RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


class Repair:
    """Cheapest edits of one conversation, whose rows come one at a time.

    Every ``_FLUSH`` rows the letters so far leave the weights.  Their rank stays,
    so later comparisons come out as before, and weights, open texts and the time
    for a row are bounded however long a conversation is.
    """

    def __init__(self) -> None:
        self.rows = self.base = 0
        start = (None, 0, 0, hashlib.sha256(), False)
        # (role initial last kept, turns inserted) -> weight, letters and hash up to ``base``, lines since
        self.paths: dict[tuple[str, int], tuple[int, Any, Any]] = {("", 0): (0, start, None)}

    def _edge(self, letter: str, inserted: int, extra: int = 0) -> int:
        place = self.rows + inserted - self.base
        return (COSTS[letter] + extra << _COST_AT) + (_DIGITS[letter] << _LETTER_BITS - 3 * (place + 1))

    @staticmethod
    def _least(found: dict, node: tuple[str, int], weight: int, trail: Any, lines: Any) -> bool:
        known = found.get(node)
        if known and known[0] <= weight:
            return False
        found[node] = (weight, trail, lines)
        return True

    def _insert(self) -> None:
        """Add paths that insert turns here; a path back to the same role with a higher cost can't win."""
        for _ in range(2):
            for (last, inserted), (weight, trail, lines) in list(self.paths.items()):
                role = "assistant" if last == "u" else "user"
                weight += self._edge("I", inserted)
                self._least(self.paths, (role[0], inserted + 1), weight, trail, (lines, f"{role}:"))
        self._drop_dear()

    def _drop_dear(self) -> None:
        cheapest: dict[str, int] = {}
        for (last, _), path in self.paths.items():
            cost = path[0] >> _COST_AT
            cheapest[last] = min(cost, cheapest.get(last, cost))
        self.paths = {n: p for n, p in self.paths.items() if p[0] >> _COST_AT == cheapest[n[0]]}

    def add(self, role: str, text: str, fault: str | None) -> None:
        """Read the next row."""
        self._insert()
        found: dict = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for (last, inserted), (weight, trail, lines) in self.paths.items():
            self._least(found, (last, inserted), weight + self._edge("D", inserted), trail, lines)
            if fault in ("blank", "duplicate"):
                continue
            for letter, new in (("K", role), ("R", "user"), ("R", "assistant")):
                then = _STEPS.get(last + new[0] if last else new[0]) if new else last
                if then is not None:
                    edge = self._edge(letter, inserted, extra)
                    self._least(found, (then, inserted), weight + edge, trail, (lines, f"{new}:{text}"))
        self.paths = found
        self._drop_dear()
        self.rows += 1
        if self.rows - self.base == _FLUSH:
            self._flush()

    def _flush(self) -> None:
        """Move the letters and lines before the current row from the weights to the trails."""
        moved, kept_bits = self.rows - self.base, _LETTER_BITS - 3 * (self.rows - self.base)
        low = {node: path[0] & (1 << _COST_AT) - 1 for node, path in self.paths.items()}
        ranks = {letters: rank for rank, letters in enumerate(sorted({bits >> kept_bits for bits in low.values()}))}
        for node, (weight, trail, lines) in self.paths.items():
            letters, rest = low[node] >> kept_bits, low[node] & (1 << kept_bits) - 1
            fresh = (weight >> _COST_AT << _COST_AT) + (ranks[letters] << _LETTER_BITS) + (rest << 3 * moved)
            self.paths[node] = (fresh, self._longer(trail, letters, moved, lines), None)
        self.base = self.rows

    @staticmethod
    def _longer(trail: Any, letters: int, count: int, lines: Any) -> tuple:
        digest, started = trail[3], trail[4]
        new = []
        while lines:
            lines, line = lines
            new.append(line)
        if new:
            digest = digest.copy()
            digest.update(("\n" * started + "\n".join(reversed(new))).encode())
        return (trail, letters, count, digest, started or bool(new))

    def finish(self) -> tuple[int, str, str]:
        """Cost, letters of the edits, and SHA-256 of the repaired turns."""
        self._insert()
        weight, trail, lines = min(
            (path for (last, _), path in self.paths.items() if last in _COMPLETE), key=lambda path: path[0]
        )
        trail = self._longer(trail, weight & (1 << _LETTER_BITS) - 1, _WIDTH, lines)
        digest, parts = trail[3].hexdigest(), []
        while trail[0]:
            before, letters, count, _, _ = trail
            parts.append("".join("\0DIKR"[letters >> 3 * place & 7] for place in range(count - 1, -1, -1)))
            trail = before
        return weight >> _COST_AT, "".join(reversed(parts)).rstrip("\0"), digest


def _fault(text: str, again: bool) -> str | None:
    bare = text.rstrip(SPACE)
    if not bare:
        return "blank"
    if again:
        return "duplicate"
    return None if bare[-1] in ".!?" else "truncated"


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of conversations whose rows follow one another, possibly over several batches."""
    names = [field.split()[0] for field in _RESULT.split(", ")]
    done: list[tuple] = []
    repair, conv, counts, turns, last_role = None, None, {}, [], None

    def close() -> None:
        if repair:
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            found = (counts[name] for name in ("blank", "duplicate", "truncated", "illegal"))
            done.append((conv, gaps, *found, *repair.finish()))

    def take() -> pa.RecordBatch:
        made = pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], _schema())
        done.clear()
        return made

    for batch in batches:
        for new, turn, role, text, again in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or new != conv:
                close()
                repair, conv, turns, last_role = Repair(), new, [], None
                counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
            fault = _fault(text, again)
            if fault:
                counts[fault] += 1
            counts["illegal"] += last_role is not None and last_role + role[:1] not in _PAIRS
            last_role = role[:1]
            if turn is not None:
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            repair.add(role, text, fault)
        yield take()
    close()
    yield take()


def _schema() -> pa.Schema:
    return pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in _RESULT.split(", ")])


def _plain(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )


# Order of a conversation's rows; nulls come first.
_ORDER = ("turn", "role", "text")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``rows`` (conv_id, turn, role, text).

    Rows count in the order of their turn, those without one first; rows of the same
    turn go by role and text.  A null role or text is a space, rows without ``conv_id``
    are one conversation, other columns are ignored and an empty table gives an empty
    one.  Each row has at most one fault, the first of:

    * ``blank``: no text but white space;
    * ``duplicate``: an earlier row has the same role and text;
    * ``truncated``: the text doesn't end in ``.``, ``!`` or ``?``.

    ``illegal`` counts neighbours whose roles don't follow one another, ``gaps`` the turn
    numbers missing between the first and the last.  ``audit`` has a letter per edit
    (see ``COSTS``); blank and duplicate rows are always deleted.  ``repaired_sha256`` is
    the hash of the turns that ``repaired_turns`` gives, as ``role:text`` lines.

    A conversation's rows pass through one task as a stream, of which 64 rows are held.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = _plain(rows).repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
    ordered = marked.sortWithinPartitions("conv_id", *_ORDER)
    return ordered.mapInArrow(_repair_all, _RESULT)


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns left after ``repairs`` (of ``repair_conversations``): conv_id, turn from 0, role, text."""
    by_place = Window.partitionBy("conv_id").orderBy("place")
    letters = repairs.select("conv_id", F.posexplode(F.split("audit", "(?<=.)(?=.)")).alias("place", "letter"))
    letters = letters.filter("letter <> ''").withColumn("nth", F.sum(F.when(F.col("letter") != "I", 1)).over(by_place))
    numbered = _plain(rows).withColumn("nth", F.row_number().over(Window.partitionBy("conv_id").orderBy(*_ORDER)))
    old = numbered.select(F.col("conv_id").alias("of"), F.col("nth").alias("row"), "role", "text")
    match = F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("row") == F.col("nth")) & (F.col("letter") != "I")
    left = letters.join(old, match, "left").filter("letter <> 'D'").withColumn("turn", F.row_number().over(by_place) - 1)
    system = F.max((F.col("turn") == 0) & (F.col("letter") == "K") & F.col("role").startswith("s")).over(
        Window.partitionBy("conv_id")
    )
    users = (F.col("turn") - system.cast("int")) % 2 == 0
    role = F.when(F.col("letter") == "K", F.col("role")).when(users, "user").otherwise("assistant")
    return left.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
