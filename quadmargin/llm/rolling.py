"""Polynomial hashes of stretches of a sequence, from one running sum.

With ``S(i) = sum(code[j] * B**j for j < i)`` modulo 2**64, the stretch from ``a`` to ``b`` hashes to
``(S(b) - S(a)) * B**-a``, which does not depend on where the stretch stands.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # any large odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = np.atleast_1d(values)  # numpy warns of overflow only where it is a single number
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def stretch_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``codes[a:b]`` for each pair of ``starts`` and ``ends``."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(codes) + 1)[starts])
