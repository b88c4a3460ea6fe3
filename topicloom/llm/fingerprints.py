"""One-permutation MinHash document fingerprints, computed with per-row Spark SQL expressions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum
hash. Empty bins are filled from non-empty ones (densification), and a few low bits of each bin are
packed into longs. See Li, Owen and Zhang, "One Permutation Hashing" (2012), Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing" (2017), and
Li and König, "b-Bit Minwise Hashing" (2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.arrays import let, matches
from topicloom.llm.ordering import long_array

# Number of random probes for an empty bin before falling back to ranking all non-empty bins.
PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Compute ``bins * bits``-bit fingerprints over lowercase shingles of ``shingle_words`` words.

    With the defaults, a fingerprint is 128 bytes and the similarity estimate has a standard error
    of at most 0.035 for texts of a few hundred words or more.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < 64
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 64, and bits one up to 16"
            )

    def add_to(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``fingerprint`` column, computed by ``of`` for texts of any length.

        All rows are preserved, including duplicates and rows with nulls. Empty input produces empty
        output.
        """
        return docs.withColumn("fingerprint", self.of(F.col(text_col)))

    def of(self, text: Column) -> Column:
        """Return the fingerprint of the full text as an array of longs.

        A text with fewer than ``shingle_words`` words is a single shingle. Null, empty and blank
        texts therefore share one fingerprint, which is dissimilar to all others.
        """
        words = matches(F.lower(F.coalesce(text, F.lit(""))), r"\S+")
        hashes = let(
            F.transform(words, lambda word: F.xxhash64(word)), self._shingle_hashes
        )
        return let(let(self._bin_minima(hashes), self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints.

        Corrects for chance collisions: bins with different minima match once in ``2 ** bits``.
        """
        lowest_bits = sum(1 << offset for offset in range(0, 64, self.bits))
        mask = F.lit(-1 if self.bits == 1 else lowest_bits).cast("long")

        def count_mismatches(x: Column, y: Column) -> Column:
            shifted_diffs = (
                F.shiftrightunsigned(x.bitwiseXOR(y), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(reduce(Column.bitwiseOR, shifted_diffs).bitwiseAND(mask))

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        return F.when(
            left.isNotNull() & right.isNotNull(),
            F.greatest(
                1 - mismatches / (self.bins * (1 - 2.0**-self.bits)), F.lit(0.0)
            ),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, start + i) for i in range(self.shingle_words))
            )

        last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        Each bin's largest possible value is added as a sentinel, so a single sort yields every bin
        in order.
        """
        shift = 65 - self.bins.bit_length()
        offset_mask = (1 << shift) - 1
        sentinels = [
            (i << shift) + offset_mask for i in range(-self.bins // 2, self.bins // 2)
        ]

        def first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(value: Column, i: Column) -> Column:
                prev_bin = F.shiftright(F.get(sorted_hashes, i - 1), shift)
                return ~F.shiftright(value, shift).eqNullSafe(prev_bin)

            return F.filter(sorted_hashes, is_bin_start)

        minima = let(
            F.sort_array(F.concat(hashes, long_array(sentinels))), first_per_bin
        )
        return F.transform(
            minima, lambda x: F.when(x.bitwiseAND(offset_mask) != offset_mask, x)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its pseudorandom probe sequence.

        The sequence depends on the bin, not the text, and starts with ``PROBES`` independent
        probes. If all of them miss, the non-empty bins are ranked by a hash of the two bin indices
        and the first is used. Like further probing, this picks uniformly among the non-empty bins.
        """

        def fill_bins(non_empty_bins: Column) -> Column:
            def fill_bin(value: Column, bin_idx: Column) -> Column:
                probes = (
                    F.xxhash64(bin_idx, F.lit(-attempt))
                    for attempt in range(1, PROBES + 1)
                )
                probed_values = (
                    minima[probe.bitwiseAND(self.bins - 1).cast("int")]
                    for probe in probes
                )
                ranks = F.transform(
                    non_empty_bins,
                    lambda source_idx: F.xxhash64(bin_idx, source_idx).bitwiseAND(
                        -self.bins
                    )
                    + source_idx,
                )
                fallback = minima[
                    F.array_min(ranks).bitwiseAND(self.bins - 1).cast("int")
                ]
                # Rehash with the bin index to keep the low bits of copied values independent.
                return F.xxhash64(F.coalesce(value, *probed_values, fallback), bin_idx)

            return F.transform(minima, fill_bin)

        bin_indices = F.sequence(F.lit(0), F.lit(self.bins - 1))
        return let(
            F.filter(bin_indices, lambda bin_idx: minima[bin_idx].isNotNull()),
            fill_bins,
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(acc: Column, bin_idx: Column) -> Column:
            return F.shiftleft(acc, self.bits).bitwiseOR(
                values[bin_idx].bitwiseAND(2**self.bits - 1)
            )

        def pack_long(start: Column) -> Column:
            bin_indices = F.sequence(start, start + (bins_per_long - 1))
            return F.aggregate(bin_indices, F.lit(0).cast("long"), append_bits)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)), pack_long
        )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0"))
    return F.lower(F.array_join(digits, ""))
