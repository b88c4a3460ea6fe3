"""Convert between byte and code-point offsets in UTF-8 without decoding it."""

from __future__ import annotations

import numpy as np

# The minimum lead byte of a two-, three- and four-byte character.
LEAD_BYTES = (0xC0, 0xE0, 0xF0)


class MultibyteIndex:
    """Offsets of multibyte characters in valid UTF-8, with cumulative continuation byte counts.

    Between multibyte characters, code-point and byte offsets differ by a constant, so ASCII needs
    no storage. All input offsets must fall on character boundaries.
    """

    def __init__(self, data: np.ndarray):
        self.byte_starts = np.flatnonzero(data >= LEAD_BYTES[0])
        continuation_counts = np.searchsorted(
            LEAD_BYTES, data[self.byte_starts], side="right"
        )
        self.excess_before = np.concatenate([[0], np.cumsum(continuation_counts)])
        self.char_starts = self.byte_starts - self.excess_before[:-1]

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code-point offsets."""
        return (
            byte_offsets
            - self.excess_before[np.searchsorted(self.byte_starts, byte_offsets)]
        )

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code-point offsets to byte offsets."""
        return (
            char_offsets
            + self.excess_before[np.searchsorted(self.char_starts, char_offsets)]
        )
