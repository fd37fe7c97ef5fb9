"""Keyed permutations of any integer range, using a Feistel network with cycle walking."""

import hmac
from collections.abc import Sequence
from hashlib import shake_256
from math import isqrt, prod
from typing import NamedTuple

ROUNDS = 10


class FeistelPermutation(NamedTuple):
    """A family of permutations under one secret key; ``step=-1`` gives their inverses.

    The network defines a secret ordering of a range, and each number maps to its successor in that
    ordering. Unlike a plain Feistel network, the permutation therefore has no fixed points.
    """

    key: bytes
    step: int = 1

    def of_number(self, number: int, size: int, tweak: str) -> int:
        """Permute ``number`` within ``range(size)``. Each ``tweak`` selects its own permutation."""
        key = hmac.digest(self.key, f"{size}:{tweak}".encode(), "sha256")
        position = _cycle_walk(key, number, size, backwards=False)
        return _cycle_walk(key, (position + self.step) % size, size, backwards=True)

    def of_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``symbols`` as a mixed-radix number, with one alphabet per position."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.of_number(number, prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _cycle_walk(key: bytes, number: int, size: int, backwards: bool) -> int:
    """Apply the network over the smallest enclosing square domain until the result is in range."""
    modulus = isqrt(size - 1) + 1
    num_bytes = modulus.bit_length() // 8 + 9

    def round_function(round_index: int, half: int) -> int:
        return int.from_bytes(
            shake_256(key + bytes([round_index]) + half.to_bytes(num_bytes)).digest(
                num_bytes
            )
        )

    while True:
        left, right = divmod(number, modulus)
        if backwards:
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        number = left * modulus + right
        if number < size:
            return number
