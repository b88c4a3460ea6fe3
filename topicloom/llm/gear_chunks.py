"""Content-defined chunking with a Gear rolling hash.

The hash at each byte is twice the previous hash plus the byte's Gear table entry, so an n-bit hash
depends only on the last n bytes. Chunk boundaries are the local maxima of the hash within a radius.
Unlike a minimum chunk size, this rule needs no scan from the start of the text, so an insertion
changes only nearby boundaries. See Xia et al., "Ddelta" (2014), for the hash, and
Bjørner, Blass and Gurevich, "Content-dependent chunking for differential compression" (2010).

A short repeating phrase produces tied maxima within the radius. Only those more than the radius
past the previous boundary are kept, so such a run is split into equal chunks.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

HASH_BYTES = 16
GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([value])) % 2**16 for value in range(256)], np.uint16
)


def gear_hashes(content: bytes) -> np.ndarray:
    """Compute the rolling hash at each byte, doubling the window in each of four passes."""
    hashes = GEAR_TABLE.take(np.frombuffer(content, np.uint8))
    for lag in (1, 2, 4, 8):
        hashes[lag:] += hashes[:-lag] << lag
    return hashes


def find_chunk_boundaries(content: bytes, radius: int) -> np.ndarray:
    """Return the chunk start offsets and the end offset. Chunks average ``2 * radius + 1`` bytes."""
    hashes = gear_hashes(content)
    # Sliding-window maximum: after the loop, window_max[i] is max(hashes[i : i + radius]).
    window_max, window_size = hashes, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        window_max = np.maximum(window_max[:-step], window_max[step:])
        window_size += step
    interior = hashes[radius:-radius]
    is_local_max = (interior >= window_max[: len(interior)]) & (
        interior >= window_max[radius + 1 :]
    )
    boundaries = _enforce_min_spacing(np.flatnonzero(is_local_max) + radius + 1, radius)
    return np.concatenate([[0], boundaries, [len(content)]])


def _enforce_min_spacing(boundaries: np.ndarray, radius: int) -> np.ndarray:
    if not (np.diff(boundaries) <= radius).any():
        return boundaries
    selected = [boundaries[0]]
    for boundary in boundaries.tolist():
        if boundary - selected[-1] > radius:
            selected.append(boundary)
    return np.array(selected)
