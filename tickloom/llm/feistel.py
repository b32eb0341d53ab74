"""A keyed permutation of any finite set, based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002)."""

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """Maps each value to its successor in a secret ordering of the domain, defined by a Feistel network.

    As a result, no value maps to itself. The permutation with ``step=-1`` is the inverse of the one with ``step=1``.
    Different tweaks give independent permutations.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer within ``range(domain_size)``."""
        derived_key = hmac.digest(self.key, f"{domain_size}:{tweak}".encode(), "sha256")
        position = _encrypt_with_cycle_walking(
            derived_key, value, domain_size, forward=True
        )
        return _encrypt_with_cycle_walking(
            derived_key,
            (position + self.step) % domain_size,
            domain_size,
            forward=False,
        )

    def fields(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as a single mixed-radix integer, keeping each value within its position's alphabet."""
        rank = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = self.number(rank, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _encrypt_with_cycle_walking(
    key: bytes, value: int, domain_size: int, forward: bool
) -> int:
    """Apply the Feistel network over the smallest square covering the domain, until the result is in the domain."""
    modulus = math.isqrt(domain_size - 1) + 1
    digest_size = modulus.bit_length() // 8 + 16

    def round_function(round_index: int, half: int) -> int:
        return int.from_bytes(
            hashlib.shake_256(b"%b%d:%x" % (key, round_index, half)).digest(digest_size)
        )

    while True:
        left, right = divmod(value, modulus)
        for round_index in range(_ROUNDS):
            if forward:
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
            else:
                left, right = (
                    right - round_function(_ROUNDS - 1 - round_index, left)
                ) % modulus, left
        value = left * modulus + right
        if value < domain_size:
            return value
