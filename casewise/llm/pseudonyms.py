"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Each value is checked, read as a number within its format, and moved by a
keyed Feistel permutation of that format's numbers.  Equal values get equal
pseudonyms in every document and spelling, different values of one format stay
different, and a card number stays a valid card number.  Digits that are no valid
value, such as a long number without a right check digit, stay as they are.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable
from functools import lru_cache
from math import isqrt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY

#: Telephone country codes of one and of two digits; all others have three.
_SHORT_CODES = frozenset("""
    1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66
    81 82 84 86 90 91 92 93 94 95 98
    """.split())

_MAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
_NUMBERS = re.compile(r"""
    (?<![\d.])(?P<address>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\d)
  | (?<!\d)(?P<date>\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4})(?!\d)
  | (?<!\d)(?P<social>\d{3}-\d\d-\d{4})(?!\d)
  | (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)
             |(?<!\d)(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d))
  | (?<!\d)(?P<account>\d(?:[ -]?\d){12,18})(?!\d)
""", re.VERBOSE | re.ASCII)


def permute(value: int, size: int, key: bytes, tweak: str,
            allowed: Callable[[int], bool] = lambda _: True) -> int:
    """Move ``value`` within the numbers below ``size`` that are ``allowed``.

    A Feistel network over two nearly equal halves permutes a slightly larger
    range; a result outside the allowed numbers is permuted again, which keeps
    the whole a permutation of them.
    """
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    width = left_size.bit_length() // 8 + 9

    def noise(step: int, half: int) -> int:
        message = key + f"|{tweak}|{size}|{step}|{half}".encode()
        return int.from_bytes(hashlib.shake_128(message).digest(width))

    while True:
        left, right = divmod(value, right_size)
        for step in range(0, ROUNDS, 2):
            left = (left + noise(step, right)) % left_size
            right = (right + noise(step + 1, left)) % right_size
        value = left * right_size + right
        if value < size and allowed(value):
            return value


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of card numbers."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced, in order."""
    following = iter(digits)
    return "".join(next(following) if c.isdigit() else c for c in pattern)


def _moved(digits: str, key: bytes, tweak: str, allowed: Callable[[str], bool] = lambda _: True) -> str:
    """Other digits, as many, that are ``allowed``."""
    width = len(digits)
    return f"{permute(int(digits), 10 ** width, key, tweak, lambda n: allowed(f'{n:0{width}d}')):0{width}d}"


def _phone(text: str, digits: str, key: bytes) -> str:
    """A phone number with its country code kept.  One written without a code is a
    North American number, as its format says, and moves as it does with the code."""
    code = "1"
    if text[0] == "+":
        code = next((digits[:n] for n in (1, 2) if digits[:n] in _SHORT_CODES), digits[:3])
        digits = digits[len(code):]
    return _refill(text, (code if text[0] == "+" else "") + _moved(digits, key, "phone" + code))


def _is_social(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _date(text: str, key: bytes) -> str | None:
    forms = ["%Y-%m-%d"] if text[4] == "-" else [f"%d{text[2]}%m{text[2]}%Y", f"%m{text[2]}%d{text[2]}%Y"]

    def day(written: str, form: str) -> int | None:
        try:
            number = datetime.datetime.strptime(written, form).toordinal() - _FIRST_DAY
        except ValueError:
            return None
        return number if 0 <= number < _DAYS else None

    def shown(number: int, form: str) -> str:
        return datetime.date.fromordinal(number + _FIRST_DAY).strftime(form)

    for i, form in enumerate(forms):
        number = day(text, form)
        if number is not None:  # a later form keeps to dates that no earlier form reads
            return shown(permute(number, _DAYS, key, ("date", "month first")[i], lambda n: all(
                day(shown(n, form), other) is None for other in forms[:i])), form)
    return None


def _letters(text: str, key: bytes) -> str:
    """Letters and digits before the last dot, moved within their kinds."""
    body, _, end = text.rpartition(".")
    kinds = [(ord("a"), 26) if c.islower() else (ord("A"), 26) if c.isupper() else
             (ord("0"), 10) if c.isdigit() else (ord(c), 1) for c in body]
    number, size = 0, 1
    for c, (first, count) in zip(body, kinds):
        number, size = number * count + ord(c) - first, size * count
    number, out = permute(number, size, key, re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "0", body)))), []
    for first, count in reversed(kinds):
        number, digit = divmod(number, count)
        out.append(chr(first + digit))
    return "".join(reversed(out)) + "." + end


@lru_cache(maxsize=10_000)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of one value; None when it is no valid value of its kind."""
    if kind == "mail":
        return _letters(text, key)
    if kind == "address":
        parts = [int(part) for part in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(parts), 1 << 32, key, kind).to_bytes(4)))
    if kind == "date":
        return _date(text, key)
    digits = "".join(c for c in text if c.isdigit())
    if kind == "phone":
        return _phone(text, digits, key)
    valid = _is_social if kind == "social" else passes_luhn
    return _refill(text, _moved(digits, key, kind, valid)) if valid(digits) else None


def pseudonymised(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with each personal value replaced, and how many there were."""
    if not text:
        return text, 0
    count = 0

    def replaced(kind: str, value: str) -> str:
        nonlocal count
        new = pseudonym(kind, value, key)
        count += new is not None
        return value if new is None else new

    parts, at = [], 0
    mails = [m.span() for m in _MAIL.finditer(text)] if "@" in text else []
    for start, end in [*mails, (len(text), len(text))]:
        parts.append(_NUMBERS.sub(lambda m: replaced(m.lastgroup, m[0]), text[at:start]))
        parts.append(replaced("mail", text[start:end]) if end > start else "")
        at = end
    return "".join(parts), count


def pseudonymise(text: Column | str, key: bytes) -> Column:
    """A text column's (text, replaced): card and account numbers, phone and
    social-security numbers, IPv4 addresses, e-mail addresses and dates give way
    to pseudonyms under ``key``.  Card and account numbers are those with a right check
    digit.  Null stays null and empty stays empty, with
    nothing replaced."""

    @F.pandas_udf("text string, replaced int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymised(t, key) for t in texts],
                            columns=["text", "replaced"], dtype=object)

    return replace(text)
