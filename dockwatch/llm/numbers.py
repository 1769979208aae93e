"""Arrays of numbers as binary columns that compress well."""

from __future__ import annotations

import numpy as np


def by_plane(numbers: np.ndarray) -> bytes:
    """32-bit numbers with the lowest bytes of all first, then the next ones: small numbers then take little room."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
