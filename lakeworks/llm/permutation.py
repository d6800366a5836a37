"""Keyed one-to-one replacement of strings within their own format.

A string is read as a number whose digits are its characters' places in their
classes (digits stay digits, vowels vowels, capitals capitals, each script's
letters in that script; other characters stay).  A keyed permutation of these
numbers, one long cycle, gives the replacement: distinct strings get distinct
replacements and none keeps its own value.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable, Sequence
from functools import lru_cache
from math import isqrt

ROUNDS = 6

# Character classes: digits, then vowels and consonants by script.
_CLASSES = [
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "çñß",
    "āăąēėęěīįōőūůűųåãõæøý", "ćčďđğģķļľłńņňřśşšţťźżž",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
]
_CLASSES += [c.upper() for c in _CLASSES[1:] if len(c.upper()) == len(c)]
_CLASS_OF = {ch: c for c in _CLASSES for ch in c}
HEX = [{ch: c for ch in c} for c in ("0123456789abcdef", "0123456789ABCDEF")]


class Keyed:
    """Permutations of 0..size-1 under a key and a purpose."""

    def __init__(self, key: bytes, purpose: str):
        self.key, self.purpose = key, purpose.encode()

    def _noise(self, i: int, value: int, size: int) -> int:
        digest = hmac.digest(self.key, b"%s|%d|%d|%d" % (self.purpose, i, value, size), "sha512")
        return int.from_bytes(digest, "big")

    def _turn(self, x: int, size: int, forth: bool) -> int:
        """A balanced Feistel network over two halves; values beyond ``size`` walk on."""
        a = isqrt(size - 1) + 1 if size > 1 else 1
        while True:
            left, right = divmod(x, a)
            for i in range(ROUNDS) if forth else reversed(range(ROUNDS)):
                sign = 1 if forth else -1
                if i % 2:
                    left = (left + sign * self._noise(i, right, size)) % a
                else:
                    right = (right + sign * self._noise(i, left, size)) % a
            x = left * a + right
            if x < size:
                return x

    def next(self, x: int, size: int) -> int:
        """The successor of ``x`` on a keyed cycle through all values below ``size``."""
        return self._turn((self._turn(x, size, True) + 1) % size, size, False)


def disguise(value: str, keyed: Keyed, valid: Callable[[str], bool] = lambda s: True, classes: dict[str, str] = _CLASS_OF) -> str:
    """Another string of the same format for which ``valid`` holds, one-to-one among valid strings.

    Replacements that aren't valid are replaced again.  Only a string without
    another valid one of its format comes back as it is.
    """
    digits = [(classes[ch], classes[ch].index(ch)) if ch in classes else None for ch in value]
    size, number = 1, 0
    for d in digits:
        if d:
            size *= len(d[0])
            number = number * len(d[0]) + d[1]
    while True:
        number = keyed.next(number, size)
        rest, out = number, []
        for ch, d in zip(reversed(value), reversed(digits)):
            if d:
                rest, at = divmod(rest, len(d[0]))
                ch = d[0][at]
            out.append(ch)
        if valid(made := "".join(reversed(out))) or made == value:
            return made


@lru_cache(4096)
def another(value: str, choices: Sequence[str], key: bytes, purpose: str) -> str:
    """Another of ``choices``, one-to-one."""
    return choices[Keyed(key, purpose).next(choices.index(value), len(choices))]
