"""Synthetic text generators and DataFrame helpers for the corpus operator tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka to mi ra su ne ho ya ki".split(),
    "bb": "sch ver ung ein ach keit lich ü ber".split(),
    "cc": "до на ми ст ро ве ли ка по".split(),
}

# Names that the operators use for temporary or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id version row block bucket component count before size copies ticket stratum digest start "
    "ends doc runs wanted rank score shard words vector kept removed_cut a.b"
).split()


def generate_text(seed, n_words, lang="aa"):
    """Generate a deterministic text of ``n_words`` synthetic words, nearly all distinct."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def replace_words(text, *positions):
    """Return the text with the words at the given positions replaced."""
    words = text.split()
    for position in positions:
        words[position] = f"changed{position}x{sum(positions)}"
    return " ".join(words)


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with at most three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def plain_shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def jaccard(left, right):
    return len(left & right) / max(len(left | right), 1)


def reference_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
