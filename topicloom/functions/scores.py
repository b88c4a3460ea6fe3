"""Term weights and word association measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are rounded before they are compared, so that ties don't depend on summation order.
DECIMALS = 9


def inverse_document_frequency(doc_count: Column, corpus_size: int) -> Column:
    """Compute the IDF as ``1 + ln(N / (df + 1))``."""
    return 1 + F.log(float(corpus_size) / (doc_count.cast("double") + 1))


def log_likelihood_ratio(
    pair_count: Column, first_count: Column, second_count: Column, total: int
) -> Column:
    """Compute Dunning's G² for a word pair.

    Of ``total`` pairs, ``first_count`` start with its first word, ``second_count`` end with its
    second word, and ``pair_count`` do both.
    """
    not_first = total - first_count
    not_second = total - second_count
    # Every contingency table cell deviates from its expected count by plus or minus this amount.
    # Using the difference keeps the precision ln(observed / expected) would lose in a huge corpus.
    deviation = pair_count - first_count.cast("double") * second_count / float(total)
    cells = [
        (pair_count, first_count, second_count, deviation),
        (first_count - pair_count, first_count, not_second, -deviation),
        (second_count - pair_count, not_first, second_count, -deviation),
        (not_first - second_count + pair_count, not_first, not_second, deviation),
    ]
    return 2 * sum(
        F.when(
            observed > 0,
            observed * F.log1p(delta / row_total / col_total * float(total)),
        ).otherwise(0.0)
        for observed, row_total, col_total, delta in cells
    )


def pointwise_mutual_information(
    pair_count: Column, first_count: Column, second_count: Column, total: Column
) -> Column:
    """Compute the PMI of two words in bits: log2 of observed over expected co-occurrences."""
    ratio = (
        pair_count.cast("double") * total / (first_count.cast("double") * second_count)
    )
    return F.round(F.log2(ratio), DECIMALS)


def cosine_distance(similarity: Column) -> Column:
    """Return one minus the cosine similarity, rounded."""
    scale = 10.0**DECIMALS
    return F.abs(F.rint((1 - similarity) * scale) / scale)
