"""Keyed permutations of any finite set (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from typing import TypeVar

Symbol = TypeVar("Symbol")

NUM_ROUNDS = 10


class FeistelPermutation:
    """Maps each value to its successor in a secret cyclic order, so that no value is its own pseudonym.

    The order is defined by a Feistel cipher over the smallest square domain that contains the set, with cycle walking
    until the result is in the set. A ``tweak`` gives each type of value its own order. ``reverse`` inverts the mapping.
    """

    def __init__(self, secret: str, reverse: bool = False) -> None:
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.sha256(secret.encode()).digest()
        self.reverse = reverse

    def of_number(self, tweak: str, number: int, domain_size: int) -> int:
        """Apply the permutation to an integer in [0, ``domain_size``)."""
        position = self._cipher(tweak, number, domain_size, decrypt=False)
        return self._cipher(
            tweak,
            (position + (-1 if self.reverse else 1)) % domain_size,
            domain_size,
            decrypt=True,
        )

    def of_symbols(
        self,
        tweak: str,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
    ) -> list[Symbol]:
        """Apply the permutation to a symbol sequence, encoded as a mixed-radix number with an alphabet per position."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.of_number(tweak, number, math.prod(map(len, alphabets)))
        result = []
        for alphabet in reversed(alphabets):
            number, digit = divmod(number, len(alphabet))
            result.append(alphabet[digit])
        return result[::-1]

    def _cipher(self, tweak: str, number: int, domain_size: int, decrypt: bool) -> int:
        modulus = math.isqrt(domain_size - 1) + 1
        prefix = self._key + f"{tweak}|{domain_size:x}".encode()
        digest_bytes = modulus.bit_length() // 8 + 16

        def round_function(round_idx: int, half: int) -> int:
            return int.from_bytes(
                hashlib.shake_256(b"%b|%x|%x" % (prefix, round_idx, half)).digest(
                    digest_bytes
                )
            )

        while True:
            halves = list(divmod(number, modulus))
            for round_idx in (
                reversed(range(NUM_ROUNDS)) if decrypt else range(NUM_ROUNDS)
            ):
                shift = round_function(round_idx, halves[1 - round_idx % 2])
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + (-shift if decrypt else shift)
                ) % modulus
            number = halves[0] * modulus + halves[1]
            if number < domain_size:
                return number
