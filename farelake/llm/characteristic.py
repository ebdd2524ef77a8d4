"""Eigenvalues and eigenvectors of symmetric integer matrices by exact arithmetic.

The characteristic polynomial is worked out modulo many primes and put together by the
Chinese remainder theorem, so its coefficients are exact. All its roots are real; how many
lie above a point is the number of sign changes of the polynomial shifted there. Bisection by that
count finds every root to any precision, repeated ones included. An eigenvector is the null
space of the matrix minus its root, found by inverse iteration.
"""

from __future__ import annotations

from math import comb

import numpy as np

ROOT_BITS = 80


def primes(number: int, below: int = 1 << 31) -> list[int]:
    """The largest ``number`` primes above 7 and under ``below``; products of two under 2^31 fit 64 bits."""
    found: list[int] = []
    for n in range(below - 1 - below % 2, 7, -2):
        if len(found) == number:
            break
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # Miller and Rabin's test; these bases decide it for all numbers of 32 bits.
        if all(pow(b, odd, n) in (1, n - 1) or any(pow(b, odd << k, n) == n - 1 for k in range(1, twos)) for b in (2, 3, 5, 7)):
            found.append(n)
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo a prime, the constant first.

    Steps that keep the polynomial bring the matrix to Hessenberg form, all zero below the
    diagonal's neighbours; there each leading block's polynomial follows from the smaller ones.
    """
    h = np.array(matrix % prime, dtype=np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % prime).sum(axis=1)) % prime
    blocks = np.zeros((size + 1, size + 1), dtype=np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        blocks[k + 1, 1:] = blocks[k, :-1]
        scale, parts = 1, [int(h[k, k])]
        for i in range(k - 1, -1, -1):
            scale = scale * int(h[i + 1, i]) % prime
            parts.append(int(h[i, k]) * scale % prime)
        taken = (np.array(parts[::-1])[:, None] * blocks[: k + 1] % prime).sum(axis=0)
        blocks[k + 1] = (blocks[k + 1] - taken) % prime
    return blocks[size]


def coefficient_bound(matrix: np.ndarray) -> int:
    """No coefficient of a positive semidefinite matrix's polynomial is larger."""
    size, trace = len(matrix), int(np.trace(matrix))
    # Sums of products of k roots are largest when all roots are equal.
    return max(comb(size, k) * (trace**k // size**k + 1) for k in range(size + 1)) * 2


def combine(residues: dict[int, np.ndarray]) -> list[int]:
    """The integers, positive or negative, with these residues modulo each prime."""
    whole = 1
    for prime in residues:
        whole *= prime
    total = [0] * len(next(iter(residues.values())))
    for prime, values in residues.items():
        rest = whole // prime
        weight = rest * pow(rest, -1, prime)
        total = [t + int(v) * weight for t, v in zip(total, values)]
    return [t % whole - (whole if 2 * (t % whole) > whole else 0) for t in total]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above the point, repeated ones counted each time."""
    shifted = list(polynomial)
    for first in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, first - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], point: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * point + c
    return total


def largest_roots(polynomial: list[int], number: int) -> tuple[list[int], int]:
    """The largest positive roots, falling, as integers over 2^bits, and those bits.

    Every root of the polynomial must be real and none negative. Repeated roots are given
    each time. A root is right to about 80 binary digits.
    """
    zeros = next(k for k, c in enumerate(polynomial) if c)
    polynomial = polynomial[zeros:]
    size = len(polynomial) - 1
    if not size:
        return [], 0
    # The smallest root is at least |c0 / c1|; scaled, it has ROOT_BITS digits or more.
    bits = max(0, ROOT_BITS + 1 + abs(polynomial[1]).bit_length() - abs(polynomial[0]).bit_length())
    scaled = [c << (bits * (size - k)) for k, c in enumerate(polynomial)]
    top = 1 << (abs(scaled[size - 1]).bit_length() + 1)
    found: list[int] = []
    # Ranges (low, high], how many roots lie above each end; the highest range is on top.
    waiting = [(0, top, size, 0)]
    while waiting and len(found) < number:
        low, high, above_low, above_high = waiting.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if high - low <= max(1, high >> ROOT_BITS):
            found += [high] * inside
        elif inside == 1 and _value(scaled, low) and _value(scaled, high):
            # A single root: the sign tells its side, at a fraction of the cost of counting.
            negative = _value(scaled, high) < 0
            while high - low > max(1, high >> ROOT_BITS):
                middle = (low + high) // 2
                low, high = (low, middle) if (_value(scaled, middle) < 0) == negative else (middle, high)
            found.append(high)
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:number], bits


def null_vector(matrix: np.ndarray, root: int, bits: int, earlier: np.ndarray) -> np.ndarray:
    """A unit eigenvector of the root (over 2^bits), at right angles to the earlier ones."""
    exact = matrix.astype(object) * (1 << bits) - np.diag([root] * len(matrix)).astype(object)
    scale = max(1, max(abs(x) for x in exact.flat))
    # A tiny shift keeps the matrix solvable; it changes no eigenvector.
    near = np.array([[x / scale for x in row] for row in exact], dtype=float) + np.eye(len(matrix)) * 2.0**-50

    def free(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - earlier.T @ (earlier @ vector)
        return vector

    vector = free(np.random.default_rng(len(earlier)).standard_normal(len(matrix)))
    for _ in range(4):
        vector = free(np.linalg.solve(near, vector))
        vector /= np.linalg.norm(vector)
    for _ in range(2):
        # What the exact matrix leaves of the vector tells the rounding errors still in it.
        whole = np.array([int(x * 2.0**60) for x in vector], dtype=object)
        left = np.array([x / (scale << 60) for x in exact @ whole], dtype=float)
        change = free(np.linalg.solve(near, left))
        vector = free(vector - (change - vector * (vector @ change)))
        vector /= np.linalg.norm(vector)
    return vector
