"""Pseudonyms for personal numbers, dates and addresses that keep their format.

Each validated value is mapped to another valid value of the same format by a keyed
permutation: a Feistel network over the numbers that the format can express. The same
value gets the same pseudonym in every document, so records stay linked; different
values never share one; without the key, the way back is closed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
# Longer e-mail names are replaced in parts of so many characters: a part is one number for the permutation.
NAME_PART = 3000
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# What may be a personal value, by kind. No match starts inside a longer word or
# number, and repeats are possessive, so long runs of characters are read once. Letters
# beyond ASCII end a word: Chinese and Japanese text has no blank before a value.
EMAIL = re.compile(r"(?<![\w.%+\-])[A-Za-z0-9_.%+\-]++@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+", re.ASCII)
NUMBERS = {
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\w@])",
    "date": r"(?<![\w.\-/])(?:\d{4}-\d{2}-\d{2}|\d{2}(?P<sep>[./])\d{2}(?P=sep)\d{4})(?!(?!T\d\d:)[\w\-/@]|\.\d)",
    "ssn": r"(?<![\w\-])\d{3}-\d{2}-\d{4}(?![\w\-@])",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w@]|\.\d)",
    "phone": r"(?<![\w+])(?:(?:\+\d{1,3}[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]?\d{4}|\+\d(?:[ .\-]?\d){7,14})(?![\w@])",
    "card": r"(?<![\w.\-])(?:\d{13,19}|\d{4}(?P<gap>[ \-])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{1,4}(?:(?P=gap)\d{1,3})?|\d{6}(?P=gap)\d{4,5}))"
            r"(?![\w\-@])",
}
# The first digits of card issuers.
_ISSUER = re.compile(r"[3-6]|2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720)")
# What a match may be cut to where a number or word after the value joined it. Cards are
# written in groups of four digits or more, the last one aside.
_CUT = {
    "iban": re.compile(NUMBERS["iban"], re.ASCII),
    "card": re.compile(r"(?=(?:[ \-]?\d){13})(?:\d{4,}[ \-])*\d+", re.ASCII),
}
_NUMBER = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in NUMBERS.items()), re.ASCII)
_DIGITS = re.compile(r"[0-9]+")


class Permutation:
    """A keyed permutation of 0 .. size - 1 that leaves no number in place (if size > 1)."""

    def __init__(self, key: bytes, name: str, size: int):
        self.size = size
        self.half = max(1, ((size - 1).bit_length() + 1) // 2)
        self.key = blake2b(f"{name}/{size}".encode(), key=key, digest_size=32).digest()

    def _round(self, number: int, part: int) -> int:
        width = (self.half + 7) // 8
        data = bytes([number]) + part.to_bytes(width, "big")
        stream = b"".join(blake2b(data + bytes([k]), key=self.key).digest() for k in range((width + 63) // 64))
        return int.from_bytes(stream[:width], "big") & ((1 << self.half) - 1)

    def _network(self, value: int, order: range) -> int:
        while True:
            left, right = value >> self.half, value & ((1 << self.half) - 1)
            for number in order:
                left, right = right, left ^ self._round(number, right)
            value = right << self.half | left
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        there = self._network(value, range(ROUNDS))
        return self._network((there + 1) % self.size, range(ROUNDS - 1, -1, -1))


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    doubled = (int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits)))
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def iban_check(code: str) -> str:
    """The two check digits for an IBAN without blanks."""
    number = int("".join(str(int(c, 36)) for c in code[4:] + code[:2] + "00"))
    return f"{98 - number % 97:02d}"


def _readings(kind: str, text: str) -> Iterator[str]:
    """A match, then what is left of it up to each earlier blank or hyphen, longest first."""
    yield text
    if kind in _CUT:
        for gap in reversed([m.start() for m in re.finditer(r"[ \-]", text)]):
            if _CUT[kind].fullmatch(text, 0, gap):
                yield text[:gap]


def _fill(shape: str, characters: str) -> str:
    """``shape`` with its letters and digits replaced in turn."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in shape)


class Pseudonymizer:
    """Replaces personal values in texts, under one secret key of up to 64 bytes."""

    def __init__(self, key: bytes):
        if not 16 <= len(key) <= 64:
            raise ValueError("the key must have 16 to 64 bytes")
        self.key = key

    def _permute(self, kind: str, value: int, size: int, valid: Callable[[int], bool] = lambda _: True) -> int:
        """The next valid number on the permutation's way from ``value``."""
        step = Permutation(self.key, kind, size)
        value = step(value)
        while not valid(value):
            value = step(value)
        return value

    def _characters(self, kind: str, text: str, valid: Callable[[str], bool] = lambda _: True) -> str:
        """Letters become letters of the same case, digits become digits; the rest stays."""
        radix = [10 if c.isdigit() else 26 for c in text if c.isalnum()]
        base = ["0" if c.isdigit() else "A" if c.isupper() else "a" for c in text if c.isalnum()]
        value, size = 0, 1
        for c, b, r in zip((c for c in text if c.isalnum()), base, radix):
            value, size = value * r + ord(c) - ord(b), size * r

        def shown(number: int) -> str:
            found = []
            for b, r in zip(reversed(base), reversed(radix)):
                number, rest = divmod(number, r)
                found.append(chr(ord(b) + rest))
            return _fill(text, "".join(reversed(found)))

        shape = "".join(base)
        return shown(self._permute(f"{kind}/{shape}", value, size, lambda n: valid(shown(n))))

    def email(self, text: str) -> str | None:
        name, _, domain = text.partition("@")
        if not any(c.isalnum() for c in name):
            return None
        parts = [name[k:k + NAME_PART] for k in range(0, len(name), NAME_PART)]
        return "".join(self._characters(f"email/{k}" if k else "email", part) for k, part in enumerate(parts)) + "@" + domain

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        def valid(d: str) -> bool:
            return _ISSUER.match(d) is not None and len(set(d)) > 1

        if luhn_digit(digits[:-1]) != digits[-1] or not valid(digits[:-1]):
            return None
        body = self._characters("card", digits[:-1], valid)
        return _fill(text, body + luhn_digit(body))

    def iban(self, text: str) -> str | None:
        code = text.replace(" ", "")
        if iban_check(code) != code[2:4]:
            return None
        body = self._characters("iban", code[4:])
        return _fill(text, code[:2] + iban_check(code[:4] + body) + body)

    def ssn(self, text: str) -> str | None:
        def valid(s: str) -> bool:
            return s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000"

        return self._characters("ssn", text, valid) if valid(text) else None

    def ip(self, text: str) -> str | None:
        octets = [int(x) for x in text.split(".")]
        if max(octets) > 255 or any(len(x) > 1 and x[0] == "0" for x in text.split(".")):
            return None
        value = self._permute("ip", int.from_bytes(bytes(octets), "big"), 1 << 32)
        return ".".join(map(str, value.to_bytes(4, "big")))

    def phone(self, text: str) -> str | None:
        """The country code stays. North American numbers stay valid ones, and those outside the
        number plan stay outside; without "+", "(" or a mark before the last four digits, the
        latter are no phone numbers."""
        digits = re.sub(r"\D", "", text)
        american = len(digits) == 10 and text[0] != "+" or len(digits) == 11 and text.startswith("+1")
        keep = len(digits) - 10 if american else 2 if text[0] == "+" else 0

        def in_plan(d: str) -> bool:
            return not american or d[0] in "23456789" and d[3] in "23456789"

        planned = in_plan(digits[keep:])
        if not planned and text[0] not in "+(" and text[-5].isdigit():
            return None
        return _fill(text, digits[:keep] + self._characters("phone", digits[keep:], lambda d: in_plan(d) == planned))

    def date(self, text: str) -> str | None:
        """Year first, or day and month in the order that makes a date (day first if both do)."""
        def read(s: str) -> tuple[int, str] | None:
            parts = (s[:4], s[5:7], s[8:]) if s[4] == "-" else (s[6:], s[3:5], s[:2])
            for order, (y, m, d) in (("dmy", parts), ("mdy", (parts[0], parts[2], parts[1])))[:1 if s[4] == "-" else 2]:
                try:
                    return date(int(y), int(m), int(d)).toordinal(), order
                except ValueError:
                    pass
            return None

        def shown(number: int) -> str:
            day = date.fromordinal(number + _FIRST_DAY)
            if text[4] == "-":
                return day.isoformat()
            return day.strftime({"dmy": "%d{0}%m{0}%Y", "mdy": "%m{0}%d{0}%Y"}[found[1]].format(text[2]))

        found = read(text)
        if not found or not _FIRST_DAY <= found[0] <= _LAST_DAY:
            return None
        return shown(self._permute(f"date/{found[1]}", found[0] - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1,
                                   lambda n: (read(shown(n)) or ("", ""))[1] == found[1]))

    def replace(self, text: str | None) -> tuple[str | None, int]:
        """The text with pseudonyms, and how many values were replaced."""
        if not text:
            return text, 0
        n = 0
        if "@" in text:
            text, n = EMAIL.subn(lambda m: self.email(m[0]) or m[0], text)
        # All other values start with their first digits, or just before them.
        parts, done, run = [], 0, _DIGITS.search(text)
        while run:
            start, end = run.span()
            while start > done and text[start - 1] in "+(":
                start -= 1
            found = _NUMBER.match(text, start) or start >= done + 2 and _NUMBER.match(text, start - 2)
            if found:
                kind = next(k for k in NUMBERS if found[k] is not None)
                for value in _readings(kind, found[0]):
                    new = getattr(self, kind)(value)
                    if new is not None:
                        parts += text[done:found.start()], new
                        n, done = n + 1, found.start() + len(value)
                        end = done
                        break
            run = _DIGITS.search(text, end)
        return "".join([*parts, text[done:]]), n


def pseudonymized(text: Column, key: bytes) -> Column:
    """Column of structs: the text with pseudonyms, and n_replaced.

    NULL stays NULL and empty stays empty; values that fail their checks (card and
    IBAN digits, calendar dates) are not personal values and stay."""
    worker = Pseudonymizer(key)

    @F.pandas_udf("text string, n_replaced long")
    def replace(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([worker.replace(t) for t in texts], columns=["text", "n_replaced"])

    return replace.asNondeterministic()(text)
