"""Eigenvalues and eigenvectors of a symmetric integer matrix without negative eigenvalues, from its exact polynomial.

The characteristic polynomial is computed modulo many primes, each time from
a Hessenberg form, and put together by the Chinese remainder theorem. As all
its roots are real, the signs of its shifted coefficients count the roots
beyond any point exactly, which isolates them. Each eigenvector then follows
from one solution of the nearly singular system at its root.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from math import comb

import numpy as np

# Binary places that roots are computed to, beside relative precision.
PLACES = 64
# Leading bits of each root that are computed, at least.
ROOT_BITS = 110
# Decimal digits carried while solving for an eigenvector.
DIGITS = 60


def is_prime(n: int) -> bool:
    """Miller-Rabin test with bases that decide every n below 3 * 10**9."""
    if n < 11:
        return n in (2, 3, 5, 7)
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return n % 2 == 1


def _hessenberg(m: np.ndarray, p: int) -> np.ndarray:
    """Similar matrix modulo ``p`` with zeros below the first subdiagonal."""
    for j in range(len(m) - 2):
        filled = np.flatnonzero(m[j + 1:, j])
        if not len(filled):
            continue
        swap = [j + 1, j + 1 + filled[0]]
        m[swap] = m[swap[::-1]]
        m[:, swap] = m[:, swap[::-1]]
        times = m[j + 2:, j] * pow(int(m[j + 1, j]), -1, p) % p
        m[j + 2:] = (m[j + 2:] - times[:, None] * m[j + 1]) % p
        m[:, j + 1] = (m[:, j + 1] + (m[:, j + 2:] * times % p).sum(axis=1)) % p
    return m


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p`` (below 2**31), constant first."""
    d = len(matrix)
    m = _hessenberg((matrix % p).astype(np.int64), p)
    of_leading = np.zeros((d + 1, d + 1), dtype=np.int64)  # polynomials of the leading submatrices
    of_leading[0, 0] = 1
    chain = np.zeros(d, dtype=np.int64)  # products of the subdiagonal up to column k
    for k in range(d):
        if k:
            chain[:k] = chain[:k] * m[k, k - 1] % p
        chain[k] = 1
        times = m[: k + 1, k] * chain[: k + 1] % p
        of_leading[k + 1, 1:] = of_leading[k, :-1]
        of_leading[k + 1] = (of_leading[k + 1] - (times[:, None] * of_leading[: k + 1] % p).sum(axis=0)) % p
    return of_leading[d]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), constant first; ``matrix`` holds Python integers, its eigenvalues aren't negative."""
    d = len(matrix)
    mean = -(-int(np.trace(matrix)) // d)
    bound = max(comb(d, k) * mean ** k for k in range(d + 1))  # no sum of products of k roots is larger
    found, modulus, p = [0] * (d + 1), 1, 1 << 31
    while modulus <= 2 * bound:
        p -= 1
        if is_prime(p):
            inverse = pow(modulus, -1, p)
            found = [c + modulus * ((int(r) - c) * inverse % p) for c, r in zip(found, polynomial_modulo(matrix, p))]
            modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in found]


def roots_above(polynomial: list[int], x: int) -> int:
    """Number of roots greater than ``x``, repeated ones counted as often. All roots must be real."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += x * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], k: int) -> list[Decimal]:
    """The ``k`` largest roots, falling, of a polynomial whose roots are all real and not negative."""
    d = len(polynomial) - 1
    scaled = [c << PLACES * (d - i) for i, c in enumerate(polynomial)]  # its roots are 2**PLACES times larger
    found: list[int] = []

    def refine(low: int, high: int, beyond: int) -> int:
        """The only root in (low, high], by the sign at the middle."""
        while high - low > max(1, high >> ROOT_BITS):
            x, value = (low + high) // 2, 0
            for c in reversed(scaled):
                value = value * x + c
            if value == 0:
                return x
            if (value < 0) == (beyond % 2 == 1):
                high = x
            else:
                low = x
        return high

    parts = [(-1, -scaled[d - 1], d, 0)]  # from, to, and the roots above each
    while parts and len(found) < k:
        low, high, above_low, above_high = parts.pop()
        if above_low == above_high + 1:
            found.append(refine(low, high, above_high))
        elif above_low > above_high:
            if high - low <= max(1, high >> ROOT_BITS):
                found += [high] * (above_low - above_high)
                continue
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    with localcontext(prec=DIGITS):
        return [Decimal(x) / (1 << PLACES) for x in found[:k]]


def eigenvector(matrix: np.ndarray, root: Decimal, earlier: list[np.ndarray], seed: int = 0) -> np.ndarray:
    """Unit vector that ``matrix`` multiplies by ``root``, at right angles to ``earlier`` ones; Decimal numbers."""
    d = len(matrix)
    to_decimal = np.vectorize(Decimal, otypes=[object])
    with localcontext(prec=DIGITS):
        tiny = max(abs(root), Decimal(1)).scaleb(-DIGITS // 2 - 5)
        rows = to_decimal(matrix)
        rows[np.diag_indices(d)] -= root
        v = to_decimal(np.random.default_rng(seed + len(earlier)).integers(1, 1000, d).astype(object))

        def square_to_earlier(v: np.ndarray) -> np.ndarray:
            for e in earlier:
                v = v - (v @ e) * e
            return v / (v @ v).sqrt()

        rows = np.column_stack([rows, square_to_earlier(v)])
        for j in range(d):
            pivot = max(range(j, d), key=lambda i: abs(rows[i, j]))
            rows[[j, pivot]] = rows[[pivot, j]]
            if abs(rows[j, j]) < tiny:
                rows[j, j] = tiny
            rows[j + 1:, j:] -= np.outer(rows[j + 1:, j] / rows[j, j], rows[j, j:])
        v = rows[:, d].copy()
        for j in range(d - 1, -1, -1):
            v[j] = (v[j] - rows[j, j + 1: d] @ v[j + 1:]) / rows[j, j]
        return square_to_earlier(v / max(map(abs, v)))


def leading_components(matrix: np.ndarray, k: int) -> tuple[list[Decimal], np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns of doubles."""
    roots = largest_roots(characteristic_polynomial(matrix), min(k, len(matrix)))
    vectors: list[np.ndarray] = []
    for root in roots:
        vectors.append(eigenvector(matrix, root, vectors))
    return roots, np.array(vectors, dtype=np.float64).reshape(len(roots), len(matrix)).T
