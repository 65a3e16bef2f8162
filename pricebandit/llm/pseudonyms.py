"""Keyed pseudonyms for personal numbers, dates and addresses, in their own format.

A value that looks like personal data is validated first (check digits, calendar,
ranges).  It is then permuted within the set of values of its format by a Feistel
network under a secret key: a card number becomes another card number with a right
check digit, a date another date.  The permutation is one to one and depends on
nothing but key, kind and value, so equal values stay linked across documents and
different ones never merge.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import functions as F

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
_DIGITS = "0123456789abcdefghijklmnopqrstuvwxyz"


@lru_cache(maxsize=1 << 16)
def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed one-to-one map of 0..size-1 onto itself.

    The value is written as two digits of a mixed radix; each round adds a keyed hash
    of one digit to the other.  A result outside the range is permuted again.
    """
    left_size = isqrt(size - 1) + 1 if size > 1 else 1
    right_size = -(-size // left_size)
    mix = lambda n, x: int.from_bytes(blake2b(f"{kind}/{size}/{n}/{x}".encode(), key=key, digest_size=32).digest(), "big")
    while True:
        left, right = divmod(value, right_size)
        for n in range(0, ROUNDS, 2):
            left = (left + mix(n, right)) % left_size
            right = (right + mix(n + 1, left)) % right_size
        value = left * right_size + right
        if value < size:
            return value


def _permute_text(text: str, alphabet: str, key: bytes, kind: str) -> str:
    radix, value = len(alphabet), 0
    for c in text:
        value = value * radix + alphabet.index(c)
    value, out = permute(value, radix ** len(text), key, f"{kind}/{radix}/{len(text)}"), []
    for _ in text:
        value, digit = divmod(value, radix)
        out.append(alphabet[digit])
    return "".join(reversed(out))


def _fill(layout: str, characters: str, replaced: Callable[[str], bool]) -> str:
    """Put ``characters`` into the places of ``layout`` that held such characters."""
    rest = iter(characters)
    return "".join(next(rest) if replaced(c) else c for c in layout)


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits``."""
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def _ascii_digit(c: str) -> bool:
    return "0" <= c <= "9"


def _within(text: str, key: bytes, kind: str, belongs: Callable[[str], bool]) -> str:
    """Permute digits among those that ``belongs`` tells alike, so that others never become one of them."""
    new = _permute_text(text, _DIGITS[:10], key, kind)
    while belongs(new) != belongs(text):
        new = _permute_text(new, _DIGITS[:10], key, kind)
    return new


def _card(found: str, key: bytes) -> str | None:
    """Card numbers; others of that length, such as times in milliseconds, stay as they are."""
    digits = "".join(filter(_ascii_digit, found))
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = _permute_text(digits[:-1], _DIGITS[:10], key, "card")
    return _fill(found, body + luhn_digit(body), _ascii_digit)


def iban_digits(country: str, account: str) -> str:
    """The two check digits between ``country`` and ``account``."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _iban(found: str, key: bytes) -> str | None:
    letters = found.replace(" ", "")
    country, check, account = letters[:2], letters[2:4], letters[4:]
    if len(letters) > 34 or iban_digits(country, account) != check:
        return None
    digits = "".join(filter(_ascii_digit, account))
    # The bank's letters and the country stay, so they are part of the kind.
    layout = "".join("0" if _ascii_digit(c) else c for c in account)
    account = _fill(account, _permute_text(digits, _DIGITS[:10], key, f"iban/{country}/{layout}"), _ascii_digit)
    return _fill(found, country + iban_digits(country, account) + account, lambda c: c != " ")


def _social(found: str, key: bytes) -> str | None:
    """Social security numbers: areas 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = map(int, found.split("-"))
    if not 0 < area < 900 or area == 666 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(value, 898 * 99 * 9999, key, "social"), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _phone(found: str, key: bytes) -> str | None:
    """Phone numbers; one with a leading 0 keeps it."""
    digits = "".join(filter(_ascii_digit, found))
    return _fill(found, _within(digits, key, "phone", lambda d: d[0] == "0"), _ascii_digit) if 8 <= len(digits) <= 15 else None


def _ip(found: str, key: bytes) -> str | None:
    parts = [int(x) for x in found.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(found: str, key: bytes) -> str | None:
    a, mark, b, _, c = re.split(r"([-./])", found)
    order = (a, b, c) if len(a) == 4 else (c, a, b) if mark == "/" else (c, b, a)
    try:
        day = date(*map(int, order)).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    new = date.fromordinal(_FIRST_DAY + permute(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date"))
    year, month, day_text = f"{new.year:04}", f"{new.month:02}", f"{new.day:02}"
    return mark.join((year, month, day_text) if len(a) == 4 else (month, day_text, year) if mark == "/" else (day_text, month, year))


def _email(found: str, key: bytes) -> str | None:
    local, domain = found.split("@")
    folded = local.lower()
    characters = "".join(c for c in folded if c in _DIGITS)
    return _fill(folded, _permute_text(characters, _DIGITS, key, "email"), lambda c: c in _DIGITS) + "@" + domain if characters else None


def _secret(found: str, key: bytes) -> str | None:
    new = _permute_text(found.lower(), _DIGITS[:16], key, "secret")
    return new.upper() if found.isupper() else new


#: Kind, what it looks like, and the function that validates and replaces it; the first that fits wins.
KINDS = [
    ("email", r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    ("secret", r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])", _secret),
    ("date", r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![\w/-])", _date),
    ("ip", r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])", _ip),
    ("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])", _iban),
    ("social", r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", _social),
    ("phone", r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w])|(?<![\w+])\+[0-9](?:[ .-]?[0-9]){7,14}(?![\w])|(?<![\w.-])[0-9]{3}-[0-9]{3}-[0-9]{4}(?![\w-])|(?<![\w./-])0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,4}(?![\w/-])", _phone),
    ("card", r"(?<![\w.-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\w])", _card),
]
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern, _ in KINDS))
_REPLACE = {kind: replace for kind, _, replace in KINDS}
_HINT = re.compile(r"[0-9@]")


def pseudonymise_text(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with its personal values replaced, and the kind of each value in order."""
    kinds: list[str] = []

    def new(match: re.Match) -> str:
        value = _REPLACE[match.lastgroup](match.group(), key)
        if value is None:
            return match.group()
        kinds.append(match.lastgroup)
        return value

    return (_ANY.sub(new, text), kinds) if _HINT.search(text) else (text, kinds)


def pseudonymise(key: str):
    """A column function from text to (text, kinds) under a secret ``key`` of any length.

    ``kinds`` has one entry for each replaced value.  A null text stays null and has
    no kinds.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    @F.arrow_udf("struct<text: string, kinds: array<string>>")
    def replace(texts: pa.Array) -> pa.Array:
        done = [(None, []) if text is None else pseudonymise_text(text, secret) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([text for text, _ in done], pa.string()), pa.array([kinds for _, kinds in done], pa.list_(pa.string()))], ["text", "kinds"])

    return replace
