"""A keyed permutation over an integer domain of any size."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import TypeVar

ROUNDS = 10

Symbol = TypeVar("Symbol")


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network with cycle walking (Black and Rogaway, 2002). Set `inverse` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute `value` within `range(domain_size)`. Each tweak selects a different permutation."""
        modulus = math.isqrt(domain_size - 1) + 1
        derived_key = (
            hashlib.sha256(self.key).digest() + f"{tweak!r}/{domain_size:x}".encode()
        )
        while True:
            value = self._permute_square(value, modulus, derived_key)
            if value < domain_size:
                return value

    def permute_symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Permute `symbols` as a single mixed-radix number, with one alphabet per position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]

    def _permute_square(self, value: int, modulus: int, derived_key: bytes) -> int:
        digest_size = modulus.bit_length() // 8 + 16

        def round_function(round_index: int, half: int) -> int:
            hasher = hashlib.shake_256(
                derived_key + f"/{round_index}/{half:x}".encode()
            )
            return int.from_bytes(hasher.digest(digest_size), "big")

        left, right = divmod(value, modulus)
        if self.inverse:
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
        return left * modulus + right
