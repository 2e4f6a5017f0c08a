"""Secrets in texts: known forms, and strings too random to be words.

Known forms are credentials assigned to a name, cloud access keys and long
hexadecimal numbers.  The rest is found by Shannon entropy: a window slides
over each candidate string, its character counts are updated as one character
enters and one leaves, and windows above the limit of the string's character
class are joined to a span.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Known forms in order: kind, pattern, the group whose length counts, least length.
KNOWN_FORMS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
#: Characters in the sliding window.
WINDOW = 20
#: Least bits per character of a window, by character class.  At most log2(20) = 4.32 is possible.
#: Random keys of 20 characters reach the limits of the first three in 97 of 100 cases, longer ones
#: more often.  The last is for names and paths, whose parts are joined by marks.
ENTROPY_LIMITS = {"hex": 3.0, "one case": 3.5, "both cases": 3.7, "joined": 3.9}
#: Strings that look random and are harmless: UUIDs, and runs of the alphabet or of digits.
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r".*(?:abcdefghijkl|ABCDEFGHIJKL|0123456789).*",
)

# Words, numbers and words with a short number, as file and page names are made of.
_NAME_PART = re.compile("[A-Z]?[a-z]*[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+")

_ORDER = {kind: place for place, kind in enumerate(["assign", "access", "hex", "entropy"])}
_NAMES = ("passw", "secret", "token", "api")
# Twenty or more characters of the base64 alphabets.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_TYPE = pa.struct(
    [(f"n_{k}", pa.int64()) for k in ("assign", "access", "hex", "entropy")]
    + [("base_sha256", pa.string()), ("spans", pa.string())]
)
_RESULT = "struct<n_assign:long,n_access:long,n_hex:long,n_entropy:long,base_sha256:string,spans:string>"


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the known forms, leftmost first within a kind."""
    lowered = text.lower()
    out = []
    for kind, pattern, group, least in KNOWN_FORMS:
        if kind == "assign" and not any(n in lowered for n in _NAMES) or kind == "access" and "AKIA" not in text:
            continue
        out += [(*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return out


def random_windows(string: str, limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Stretches of ``string`` covered by windows with at least ``limit`` bits per character."""
    logs = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    counts: dict[str, int] = {}
    same = 0.0  # sum of n * log2(n) over the counts n
    out: list[tuple[int, int]] = []
    for end, char in enumerate(string, 1):
        n = counts[char] = counts.get(char, 0) + 1
        same += logs[n] - logs[n - 1]
        if end > window:
            n = counts[string[end - window - 1]]
            counts[string[end - window - 1]] = n - 1
            same += logs[n - 1] - logs[n]
        if end >= window and logs[window] / window - same / window >= limit:
            start = end - window
            if out and out[-1][1] >= start:
                out[-1] = (out[-1][0], end)
            else:
                out.append((start, end))
    return out


def character_class(string: str) -> str | None:
    """Key of ``ENTROPY_LIMITS`` for ``string``, or nothing when it is made like a word or a number."""
    upper, lower = len(re.findall("[A-Z]", string)), len(re.findall("[a-z]", string))
    if not upper + lower:
        return None
    if not re.search("[0-9]", string):
        # Words and names joined together have few capitals, or few small letters.
        return "both cases" if min(upper, lower) >= 0.3 * len(string) else None
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", string):
        return "hex"
    if re.search(f"[0-9a-z]{{{WINDOW}}}|[0-9A-Z]{{{WINDOW}}}", string):
        return "one case"
    return "both cases" if upper and lower else "joined"


def judged_parts(string: str) -> list[tuple[int, str]]:
    """What of ``string`` may be a key, with its place: all of it, or single parts of a path or name.

    A string is a path or name when marks part it and words or numbers make up half of it.
    """
    parts = [(m.start(), m[0]) for m in re.finditer("[A-Za-z0-9]+", string)]
    plain = sum(len(part) for _, part in parts if _NAME_PART.fullmatch(part))
    if len(parts) < 2 or 2 * plain < sum(len(part) for _, part in parts):
        return [(0, string)]
    return [(at, part) for at, part in parts if len(part) >= WINDOW]


def entropy_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, str]]:
    """Spans of random-looking strings that are not allowed."""
    out = []
    for m in _CANDIDATE.finditer(text):
        if allowed.fullmatch(m[0]):
            continue
        for at, part in judged_parts(m[0]):
            kind = character_class(part)
            if kind and not allowed.fullmatch(part):
                start = m.start() + at
                out += [(start + a, start + b, "entropy") for a, b in random_windows(part, ENTROPY_LIMITS[kind])]
    return out


def find_secrets(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Secrets of each whole text, with code-point offsets (end exclusive).

    ``spans`` lists ``kind:start:end`` by start, then kind; ``base_sha256`` is
    the hash of the same list without entropy spans.  Entropy spans inside a
    known form are left out, and so are strings that ``allowed`` matches whole;
    known forms always stay.  A null text counts as empty.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        harmless = re.compile("|".join(f"(?:{a})" for a in allowed) or r"(?!)", re.DOTALL)
        for batch in batches:
            yield pa.array([_found(t.as_py() or "", harmless) for t in batch], _TYPE)

    return F.arrow_udf(scan, _RESULT)(text)


def _found(text: str, harmless: re.Pattern) -> dict:
    base = sorted(known_spans(text), key=_place)
    more = [s for s in entropy_spans(text, harmless) if not any(b[0] <= s[0] and s[1] <= b[1] for b in base)]
    kinds = [kind for _, _, kind in base + more]
    return {f"n_{k}": kinds.count(k) for k in _ORDER} | {
        "base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(),
        "spans": _joined(sorted(base + more, key=_place)),
    }


def _place(span: tuple[int, int, str]) -> tuple[int, int]:
    return span[0], _ORDER[span[2]]


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
