"""Format-preserving pseudonyms for personal data in texts.

Every value found is checked, turned into a number below the count of valid
values of its format, permuted by a keyed Feistel network and written back in
the same layout.  A permutation maps equal values to equal pseudonyms and
different ones to different ones, so records stay linked across documents,
while nobody without the key can reverse it.
"""

from __future__ import annotations

import datetime
import functools
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY


class Permutation:
    """Keyed permutations of the whole numbers below any size."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def __call__(self, value: int, size: int, purpose: str) -> int:
        """Permute ``value``; results at or above ``size`` are permuted again until one fits."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for i in range(ROUNDS):
                data = f"{purpose}|{size}|{i}|{right}".encode()
                mixed = hashlib.blake2b(data, key=self.key, digest_size=32).digest()
                left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
            value = left << half | right
            if value < size:
                return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _laid_out(layout: str, digits: str) -> str:
    """``layout`` with its digits replaced in order."""
    following = iter(digits)
    return "".join(next(following) if c.isdecimal() else c for c in layout)


def _card(text: str, permute: Permutation) -> str | None:
    digits = re.sub("[^0-9]", "", text)
    if not 13 <= len(digits) <= 19 or digits[0] == "0" or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    low = 10 ** (len(digits) - 2)
    body = str(permute(int(digits[:-1]) - low, 9 * low, "card") + low)
    return _laid_out(text, body + luhn_digit(body))


def _phone(text: str, permute: Permutation) -> str | None:
    country, rest = re.fullmatch(r"(\+[0-9]{1,3}|)(.*)", text, re.DOTALL).groups()
    digits = re.sub("[^0-9]", "", rest)
    if not 7 <= len(digits) <= 14:
        return None
    return country + _laid_out(rest, str(permute(int(digits), 10 ** len(digits), "phone")).zfill(len(digits)))


def _address(text: str, permute: Permutation) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2**32, "address").to_bytes(4, "big")))


def _social(text: str, permute: Permutation) -> str | None:
    area, group, serial = (int(x) for x in text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    # 898 areas, 99 groups and 9999 serials are valid.
    area -= 1 + (area > 666)
    value = permute((area * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, "social")
    value, serial = divmod(value, 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _date(text: str, permute: Permutation) -> str | None:
    mark = re.search("[^0-9]", text)[0]
    year_first = text.index(mark) == 4
    orders = ("%Y{0}%m{0}%d",) if year_first else ("%d{0}%m{0}%Y", "%m{0}%d{0}%Y")
    for order in orders:
        try:
            day = datetime.datetime.strptime(text, order.format(mark)).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < _DAYS:
            new = datetime.date.fromordinal(permute(day, _DAYS, "date") + _FIRST_DAY)
            return new.strftime(order.format(mark))
    return None


def _characters(text: str, permute: Permutation, purpose: str) -> str:
    """``text`` with its letters replaced by letters of the same case and its digits by digits."""
    letters = re.sub("[^a-z]", "", text.lower())
    digits = re.sub("[^0-9]", "", text)
    number = 0
    for c in letters:
        number = number * 26 + ord(c) - 97
    number = permute(number * 10 ** len(digits) + int(digits or 0), 26 ** len(letters) * 10 ** len(digits), purpose)
    out = []
    for c in reversed(text):
        if c.isdecimal() and c.isascii():
            number, left = divmod(number, 10)
            out.append(str(left))
        elif c.isascii() and c.isalpha():
            number, left = divmod(number, 26)
            out.append(chr(left + (65 if c.isupper() else 97)))
        else:
            out.append(c)
    return "".join(reversed(out))


def _email(text: str, permute: Permutation) -> str | None:
    local, _, domain = text.partition("@")
    return _characters(local, permute, "email") + "@" + domain


def _account(text: str, permute: Permutation) -> str | None:
    plain = text.replace(" ", "")
    country, own = plain[:2], plain[4:]
    if _remainder(own + plain[:4]) != 1:
        return None
    new = _characters(own, permute, f"account {country}")
    following = iter(f"{country}{98 - _remainder(new + country + '00'):02d}{new}")
    return "".join(c if c == " " else next(following) for c in text)


def _remainder(account: str) -> int:
    """Remainder by 97 of an account number whose letters count from 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account)) % 97


def _whole(text: str) -> list[tuple[int, int]]:
    return [(0, len(text))]


def _phone_parts(text: str) -> list[tuple[int, int]]:
    """Beginnings of ``text`` that may be a phone number: of its country's length first, then the longest."""
    if text[0] != "+":
        return []
    digits = re.sub("[^0-9]", "", text)
    usual = next((len(code) + n for code, n in _NATIONAL_DIGITS.items() if digits.startswith(code)), 0)
    usual += "(0)" in text
    ends = [m.end() for m in re.finditer(r"[0-9]+\)?", text)]
    counts = [sum(map(str.isdecimal, text[:end])) for end in ends[:16]]
    likely = sorted(zip(counts, ends), key=lambda x: (x[0] != usual, -x[0]))
    return [(0, end) for count, end in likely if count <= 15]


def _account_parts(text: str) -> list[tuple[int, int]]:
    """The beginning of ``text`` that has the length of its country's account numbers."""
    usual = _ACCOUNT_LENGTHS.get(text[:2])
    ends = [i for i, c in enumerate(text, 1) if c != " "]
    return [(0, ends[usual - 1])] if usual and len(ends) >= usual else []


def _card_parts(text: str) -> list[tuple[int, int]]:
    """Parts of a run of digit groups that may be a card number, likely layouts and first digits first.

    Groups laid out in other ways count only as a whole run: of the many parts
    of a row of small numbers, some have a right check digit by chance.
    """
    groups = [m.span() for m in re.finditer("[0-9]+", text)]
    found = []
    for i, (start, _) in enumerate(groups):
        sizes: tuple[int, ...] = ()
        for j in range(i, min(i + 5, len(groups))):
            sizes += (groups[j][1] - groups[j][0],)
            if sum(sizes) > 19:
                break
            marks = {text[end] for _, end in groups[i:j]}
            if sum(sizes) < 13 or len(marks) > 1:
                continue
            if sizes in _CARD_LAYOUTS or min(sizes) >= 4:
                place = _CARD_LAYOUTS.index(sizes) if sizes in _CARD_LAYOUTS else len(_CARD_LAYOUTS)
                found.append((place, text[start] not in "23456", start, groups[j][1]))
    return [(start, end) for _, _, start, end in sorted(found)] + [(groups[0][0], end) for _, end in groups[-1:]]


#: Digits after the country code, where a country has one length.
_NATIONAL_DIGITS = {"1": 10, "7": 10, "31": 9, "33": 9, "34": 9, "41": 9, "48": 9, "52": 10, "61": 9, "86": 11, "91": 10}
#: Characters of an international bank account number, by country.
_ACCOUNT_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IT": 27, "LT": 20, "LU": 20, "LV": 21, "NL": 18,
    "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "TR": 26,
}
_CARD_LAYOUTS = ((4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3), (4, 3, 3, 3))

#: Kinds of value in order of precedence: name, pattern of the stretches that
#: may hold values, their parts to try in turn, and what writes the pseudonym
#: of a part or returns nothing when it is not valid.
KINDS: tuple[tuple[str, str, Callable[[str], list[tuple[int, int]]], Callable[[str, Permutation], str | None]], ...] = (
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _whole, _email),
    ("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}", _account_parts, _account),
    ("address", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", _whole, _address),
    ("date", r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./-])[0-9]{2}\1[0-9]{4})(?![0-9])", _whole, _date),
    ("social", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _whole, _social),
    ("phone", r"\+[0-9]+(?:[ .-]?(?:\([0-9]{1,4}\)|[0-9]+))*", _phone_parts, _phone),
    ("phone", r"(?<![0-9A-Za-z])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", _whole, _phone),
    ("phone", r"(?<![0-9A-Za-z+.,/-])0[1-9](?:([ .-]?)[0-9]{2})(?:\1[0-9]{2}){3}(?![0-9A-Za-z]|[ .,/-][0-9])", _whole, _phone),
    ("card", r"(?<![0-9A-Za-z])[0-9]+(?:[ -][0-9]+)*(?![0-9A-Za-z])", _card_parts, _card),
)

_HINT = re.compile("@|[0-9][^A-Za-z]{0,3}[0-9]")
_COUNTS = ("n_email", "n_address", "n_date", "n_social", "n_card", "n_phone", "n_account")
_TYPE = pa.struct([("text", pa.string()), *((name, pa.int64()) for name in _COUNTS)])
_RESULT = "struct<text:string," + ",".join(f"{name}:long" for name in _COUNTS) + ">"


def _free(taken: bytearray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Stretches between ``start`` and ``end`` that no value found so far covers."""
    while 0 <= (start := taken.find(0, start, end)):
        stop = taken.find(1, start, end)
        yield start, stop if stop >= 0 else end
        start = stop if stop >= 0 else end


class Pseudonymizer:
    """Replaces personal data in one text at a time."""

    def __init__(self, key: bytes):
        self.permute = Permutation(key)
        self.patterns = [(name, re.compile(pattern), parts, write) for name, pattern, parts, write in KINDS]
        self.write = functools.lru_cache(100_000)(lambda write, value: write(value, self.permute))

    def __call__(self, text: str) -> dict:
        """The new text and the number of values replaced, by kind."""
        counts = dict.fromkeys(_COUNTS, 0)
        found: list[tuple[int, int, str]] = []
        if _HINT.search(text):
            taken = bytearray(len(text))
            for name, pattern, parts, write in self.patterns:
                for match in pattern.finditer(text):
                    for first, last in _free(taken, *match.span()) if parts is not _whole else [match.span()]:
                        for start, end in parts(text[first:last]):
                            start, end = first + start, first + end
                            if taken.find(1, start, end) >= 0:
                                continue
                            new = self.write(write, text[start:end])
                            if new is not None:
                                found.append((start, end, new))
                                taken[start:end] = b"\1" * (end - start)
                                counts[f"n_{name}"] += 1
        out, at = [], 0
        for start, end, new in sorted(found):
            out += [text[at:start], new]
            at = end
        return {"text": "".join([*out, text[at:]]), **counts}


def pseudonymize(text: Column, key: bytes) -> Column:
    """Each whole text with its personal data replaced: ``struct<text, n_email, ...>``.

    Values that fail their format's check (a card's check digit, a date that
    does not exist) stay as they are.  A null text stays null with counts of 0.
    """

    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = Pseudonymizer(key)
        nothing = work("") | {"text": None}
        for batch in batches:
            yield pa.array([nothing if t is None else work(t) for t in batch.to_pylist()], _TYPE)

    return F.arrow_udf(replace, _RESULT)(text)
