"""Words of many texts at once, as numbers in arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are turned into words at a time; a longer text is taken whole.
SLICE_BYTES = 12_000_000
#: Factor of rolling hashes over word hashes; odd, so that no word drops out.
BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_set(characters: bytes) -> np.ndarray:
    """For each byte whether it is among the given ones."""
    return np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(characters, np.uint8))


def slices(texts: list[bytes], size: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of texts with about ``size`` bytes each."""
    start = held = 0
    for at, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(start, at)
            start, held = at, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def coded_words(joined: bytes, gaps: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between ``gaps``: the number of each in a vocabulary, that vocabulary, and where each word starts."""
    data = np.frombuffer(joined, np.uint8)
    inside = ~gaps[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, starts
