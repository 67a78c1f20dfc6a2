"""Computes exact integer matrix products with float32 GEMM, using a residue number system.

NumPy does not use BLAS for integer matrices, and float32 represents integers exactly only up to
2^24. Modulo a prime below 256, however, an inner product stays under that bound. The product is
therefore computed modulo as many primes as its magnitude requires, then reconstructed with Garner's
algorithm for the Chinese remainder theorem. Residues and digits are centred on zero, so signs need
no special handling.
"""

from __future__ import annotations

import math
from copy import copy

import numpy as np

# The largest primes below 256. Their product exceeds 2^64.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

# The sum of this many products of centred residues, plus one more residue, stays below 2^24.
_TERMS_PER_SUM = 1024


class ResidueMatrix:
    """A 64-bit integer matrix whose residues are computed lazily and cached."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self._squares = np.square(rows, dtype=np.float64).sum(axis=1)
        self._chosen: np.ndarray | slice = slice(None)
        self._residues: dict[int, np.ndarray] = {}

    @property
    def longest(self) -> float:
        """The maximum L2 norm of any row, padded to cover rounding error in the sum of squares."""
        return math.sqrt(self._squares[self._chosen].max(initial=0)) * (1 + 1e-9)

    def select(self, mask: np.ndarray) -> ResidueMatrix:
        """Return a view of the ``rows`` where ``mask`` is true. Views share the residue cache."""
        view = copy(self)
        view._chosen = np.flatnonzero(mask)
        return view

    def residues(self, prime: int) -> np.ndarray:
        """Return the rows modulo ``prime``, centred on zero, as float32."""
        if prime not in self._residues:
            self._residues[prime] = _centred_residues(self.rows % prime, prime).astype(
                np.float32
            )
        return self._residues[prime][self._chosen]


def select_primes(bound: float) -> tuple[int, ...]:
    """Return the fewest primes that uniquely represent every integer in ``[-bound, bound]``."""
    if bound >= 2**63:
        raise OverflowError(
            "These vectors are too long for 64-bit scores. Use a smaller scale."
        )
    counts = range(1, len(PRIMES) + 1)
    return next(
        PRIMES[:count] for count in counts if math.prod(PRIMES[:count]) > 2 * bound
    )


def inner_products(left: ResidueMatrix, right: ResidueMatrix) -> np.ndarray:
    """Return the exact inner product of each left row with each right row.

    If the dimensions differ, the shorter rows are treated as zero-padded.
    """
    primes = select_primes(left.longest * right.longest)
    digits: list[np.ndarray] = []
    for i, prime in enumerate(primes):
        remainder = _matmul_mod(left.residues(prime), right.residues(prime), prime)
        for j, digit in enumerate(digits):
            remainder -= digit * (math.prod(primes[:j]) % prime)
        digits.append(
            _centred_residues(remainder * pow(math.prod(primes[:i]), -1, prime), prime)
        )
    products = digits.pop().astype(np.int64)
    for digit, prime in reversed(list(zip(digits, primes))):
        products *= prime
        products += digit
    return products


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    dim = min(left.shape[1], right.shape[1])
    total = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, dim, _TERMS_PER_SUM):
        chunk = slice(start, min(start + _TERMS_PER_SUM, dim))
        total += (left[:, chunk] @ right[:, chunk].T).astype(np.int32)
        total = _centred_residues(total, prime)
    return total


def _centred_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Return the residues nearest zero. In NumPy, ``//`` by a constant is much faster than ``%``."""
    return values - (values + prime // 2) // prime * prime
