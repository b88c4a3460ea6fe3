"""Fill-in-the-middle (FIM) for texts that exceed a model's context length.

If a long text is transformed first and chunked afterwards, its middle ends up in a different
example from its prefix or suffix and provides no infilling signal. Each window is therefore
transformed independently, as recommended by Bavarian et al. (2022).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.names import unique_column_name
from topicloom.llm.batches import map_texts
from topicloom.llm.fill_in_middle import InfillingConfig, fill_in_middle
from topicloom.llm.utf8_index import MultibyteIndex


def fill_in_middle_by_window(
    docs: DataFrame, max_chars: int, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Split each text into windows and apply ``fill_in_middle``, with its usual rules, to each.

    ``window`` is the zero-based index and ``text`` is that window's chunk; the chunks concatenate
    to the full text. No ``output`` exceeds ``max_chars`` code points, including sentinel tokens. A
    text that fits in one window, including a null or empty one, gives the same result as
    ``fill_in_middle``; later windows are randomized independently. Duplicate rows produce identical
    windows. Other columns are copied to each window, except that those named like an output column
    are overwritten. Empty input returns an empty DataFrame.
    """
    window_chars = max_chars - sum(map(len, config.marks))
    if window_chars < 1:
        raise ValueError(f"{max_chars} code points leave no room beside the marks")

    def make_splitter():
        return lambda texts: [
            [split_into_windows(text, window_chars) for text in texts]
        ]

    valid_df = docs.drop("window").withColumn("text", F.make_valid_utf8("text"))
    split_df = map_texts(valid_df, "text", "text array<string>", make_splitter)
    windows_col, original_id_col = (
        unique_column_name(name, docs) for name in ("windows", "own_id")
    )
    windows_df = split_df.withColumnsRenamed(
        {"text": windows_col, "doc_id": original_id_col}
    )
    windows_df = windows_df.select(
        "*", F.posexplode(windows_col).alias("window", "text")
    ).drop(windows_col)
    window_suffix = F.when(F.col("window") > 0, F.format_string(":%d", "window"))
    sampling_key = F.concat_ws("", F.col(original_id_col).cast("string"), window_suffix)
    fim_df = fill_in_middle(windows_df.withColumn("doc_id", sampling_key), config)
    return fim_df.drop("doc_id").withColumnRenamed(original_id_col, "doc_id")


def split_into_windows(text: bytes, max_chars: int) -> list[bytes]:
    """Split UTF-8 text into windows of at most ``max_chars`` code points.

    Each window ends after the last complete line that fits, or at the limit if no line does.
    """
    if len(text) <= max_chars:
        return [text]
    data = np.frombuffer(text, np.uint8)
    index = MultibyteIndex(data)
    line_ends = index.to_chars(np.append(0, np.flatnonzero(data == ord("\n")) + 1))
    starts, n_chars = [0], index.to_chars(len(text))
    while (limit := starts[-1] + max_chars) < n_chars:
        line_end = line_ends[np.searchsorted(line_ends, limit, side="right") - 1]
        starts.append(line_end if line_end > starts[-1] else limit)
    return [
        text[start:stop] for start, stop in pairwise(index.to_bytes([*starts, n_chars]))
    ]
