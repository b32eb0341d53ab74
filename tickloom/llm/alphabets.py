"""Alphabets for format-preserving substitution of letters and digits in any script."""

import functools
from collections import defaultdict
from unicodedata import ucd_3_2_0

_PAGE_SIZE = 256


def fold_case(sign: str) -> str:
    """Lowercase a character if its case mapping round-trips; otherwise return it unchanged."""
    lowercase = sign.lower()
    return lowercase if len(lowercase) == 1 and lowercase.upper() == sign else sign


def alphabet_of(sign: str) -> str:
    """Return the characters with the same script and category as ``sign`` in its page of 256 code points.

    ``sign`` must be a letter or digit normalised by :func:`fold_case`. ASCII characters form separate alphabets, as do
    letters with no uppercase form.
    """
    return _build_alphabets(ord(sign) // _PAGE_SIZE)[sign]


@functools.cache
def _build_alphabets(page: int) -> dict[str, str]:
    alphabets_by_class = defaultdict(str)
    for char in map(chr, range(page * _PAGE_SIZE, (page + 1) * _PAGE_SIZE)):
        if char.isalnum() and fold_case(char) == char:
            alphabets_by_class[_char_class(char)] += char
    return {
        char: alphabet for alphabet in alphabets_by_class.values() for char in alphabet
    }


def _char_class(sign: str) -> tuple:
    """Return a character's grouping key. The Unicode version is pinned so newer letters don't alter existing alphabets."""
    has_uppercase = sign.upper() != sign and fold_case(sign.upper()) == sign
    script = ucd_3_2_0.name(sign, "").partition(" ")[0]
    return sign.isascii(), script, ucd_3_2_0.category(sign), has_uppercase
