"""Fill-in-the-middle (FIM) transformation of training documents.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Split
points are computed on the raw bytes of a whole Arrow batch using a ``MultibyteIndex``. Python
returns only the offsets, and the JVM slices the bytes. No shuffle is required.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.names import unique_column_name
from topicloom.llm.batches import pieces, encode_utf8
from topicloom.llm.utf8_index import MultibyteIndex

_SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for splitting and formatting texts.

    Texts are split on ``unit`` boundaries, either ``line`` or ``char``. ``percent`` of the texts
    are transformed, and ``spm_percent`` of those use suffix-prefix-middle order. ``marks`` are the
    sentinel tokens that precede the prefix, suffix and middle, respectively.
    """

    unit: str = "line"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in ("line", "char"):
            raise ValueError(f"the unit is line or char, not {self.unit}")
        # With this format, concatenating text and a sentinel can't create a spurious sentinel.
        if len(set(self.marks)) != 3 or not all(
            re.fullmatch("<[^<>]+>", sentinel) for sentinel in self.marks
        ):
            raise ValueError(
                "the marks must be three different names in angle brackets"
            )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``n`` (unit count), ``form``, ``prefix_chars``, ``middle_chars`` and the FIM ``output``.

    ``form`` is ``psm`` or ``spm``, giving the order of prefix, suffix and middle. Texts that are
    not sampled, contain a sentinel, or are empty or null have form ``plain``, null lengths and the
    text itself as output. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    Texts are never truncated. Two equal split points produce an empty middle.

    Sampling depends only on the seed and ``doc_id``, so duplicate rows and reruns give the same
    result. A null id is treated as an empty one. Other columns are preserved, except that any with
    the same names as the new columns are replaced. Empty input produces empty output.
    """
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    hash_key = F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string"))
    split_hash_a, split_hash_b, sample_hash, order_hash = (
        F.conv(F.substring(F.sha2(hash_key, 256), 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(4)
    )
    is_plain = (text == "") | (sample_hash % 100 >= config.percent)
    for sentinel in config.marks:
        is_plain |= text.contains(sentinel)
    form = (
        F.when(is_plain, "plain")
        .when(order_hash % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )

    splits_name = unique_column_name("cuts", docs)
    splits = F.col(splits_name)
    is_split = F.col("form") != "plain"
    df = docs.withColumn(
        splits_name,
        _make_splitter(config.unit)(encode_utf8(text), split_hash_a, split_hash_b),
    )
    df = df.withColumns({"n": splits["n"], "form": form})
    new_columns = {
        name: F.when(is_split, splits[name])
        for name in ("prefix_chars", "middle_chars")
    }
    new_columns["output"] = F.when(
        is_split, _format_fim_output(encode_utf8(text), splits, config)
    ).otherwise(text)
    return df.withColumns(new_columns).drop(splits_name)


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the input text of ``fill_in_middle`` from its ``output`` and ``form``."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = config.marks

    def text_between(opening: str, closing: str) -> Column:
        return F.split_part(
            F.substring_index(output, closing, 1), F.lit(opening), F.lit(2)
        )

    middle = F.split_part(output, F.lit(middle_sentinel), F.lit(2))
    psm = F.concat(
        text_between(prefix_sentinel, suffix_sentinel),
        middle,
        text_between(suffix_sentinel, middle_sentinel),
    )
    spm = F.concat(
        text_between(prefix_sentinel, middle_sentinel),
        middle,
        text_between(suffix_sentinel, prefix_sentinel),
    )
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def _format_fim_output(data: Column, splits: Column, config: InfillingConfig) -> Column:
    prefix_bytes = splits["prefix_bytes"]
    middle_bytes = splits["middle_bytes"]
    parts = (
        F.substr(data, F.lit(1), prefix_bytes),
        F.substr(data, prefix_bytes + middle_bytes + 1),
        F.substr(data, prefix_bytes + 1, middle_bytes),
    )
    prefix, suffix, middle = (
        F.concat(F.lit(sentinel), part.cast("string"))
        for sentinel, part in zip(config.marks, parts)
    )
    psm = F.concat(prefix, suffix, middle)
    spm = F.concat(suffix, prefix, middle)
    return F.when(F.col("form") == "psm", psm).otherwise(spm)


def _make_splitter(unit: str):
    @F.arrow_udf(", ".join(f"{name} long" for name in _SPLIT_FIELDS))
    def compute_splits(
        texts: pa.Array, split_hash_a: pa.Array, split_hash_b: pa.Array
    ) -> pa.Array:
        split_hashes = np.stack([split_hash_a.to_numpy(), split_hash_b.to_numpy()])
        splits = np.empty((len(_SPLIT_FIELDS), len(texts)), np.int64)
        for chunk in pieces(texts):
            splits[:, chunk] = find_split_points(
                texts[chunk], split_hashes[:, chunk], unit
            )
        return pa.StructArray.from_arrays(list(splits), _SPLIT_FIELDS)

    return compute_splits


def find_split_points(
    texts: pa.Array, split_hashes: np.ndarray, unit: str
) -> np.ndarray:
    """Return each text's unit count and its prefix and middle lengths in code points and bytes.

    Each of the two rows of ``split_hashes`` selects a split point, modulo the number of unit
    boundaries in the text.
    """
    data, byte_offsets = _joined(texts)
    index = MultibyteIndex(data)
    char_offsets = index.to_chars(byte_offsets)
    if unit == "char":
        unit_counts = np.diff(char_offsets)
        char_splits = char_offsets[:-1] + np.sort(
            split_hashes % (unit_counts + 1), axis=0
        )
        byte_splits = index.to_bytes(char_splits)
    else:
        line_offsets = np.union1d(byte_offsets, np.flatnonzero(data == ord("\n")) + 1)
        first_line_idx = np.searchsorted(line_offsets, byte_offsets)
        unit_counts = np.diff(first_line_idx)
        byte_splits = line_offsets[
            first_line_idx[:-1] + np.sort(split_hashes % (unit_counts + 1), axis=0)
        ]
        char_splits = index.to_chars(byte_splits)
    char_lengths = np.diff(char_splits, axis=0, prepend=char_offsets[None, :-1])
    return np.vstack(
        [
            unit_counts,
            char_lengths,
            np.diff(byte_splits, axis=0, prepend=byte_offsets[None, :-1]),
        ]
    )


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' contiguous Arrow data buffer and their boundary offsets within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
