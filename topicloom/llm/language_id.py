"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample. Inference is a map-only pass over every text in full.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm import byte_gru
from topicloom.llm.batches import pieces, encode_utf8

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Minimum probability for assigning a byte window to a language.
MIN_WINDOW_CONFIDENCE = 0.5
_LETTER_PATTERN = r"\p{L}"
_SAMPLE_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and classifier weights. ``weights`` is None if no language was learned."""

    languages: tuple[str, ...]
    weights: byte_gru.Weights | None


def fit_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_rows: int = 8000,
    excerpt_chars: int = 512,
    training: byte_gru.TrainingConfig = byte_gru.TrainingConfig(),
) -> LanguageModel:
    """Train on at most ``sample_rows`` excerpts of ``excerpt_chars``, stratified by language.

    Rows and excerpt offsets are chosen by hashing the text, so the model doesn't depend on row
    order or partitioning, and duplicates count once. Rows with a null language or no letters are
    ignored. If no rows remain, the model predicts ``und`` for every text.
    """
    df = labelled_df.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    df = df.withColumn(
        "ticket", F.pmod(F.xxhash64("text", F.lit(training.seed)), _SAMPLE_HASH_RANGE)
    )

    counts = df.groupBy("lang").agg(F.approx_count_distinct("ticket"))
    counts = counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the column {lang} holds more than {MAX_LANGUAGES} languages")
    if not counts:
        return LanguageModel((), None)

    fractions = [sample_rows / len(counts) / max(count, 1) for _, count in counts]
    fraction = F.map_from_arrays(F.lit([name for name, _ in counts]), F.lit(fractions))[
        F.col("lang")
    ]
    n_starts = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("ticket"), n_starts) + 1).cast("int")
    sampled_df = df.filter(F.col("ticket") < fraction * _SAMPLE_HASH_RANGE)
    sampled_df = sampled_df.select(
        "ticket", "lang", encode_utf8(F.substring("text", start, excerpt_chars))
    )
    sample = sampled_df.distinct().orderBy(1, 2, 3).limit(sample_rows).collect()
    if not sample:
        return LanguageModel((), None)

    _, names, excerpts = zip(*sample)
    languages = tuple(sorted(set(names)))
    labels = np.array([languages.index(name) for name in names])
    return LanguageModel(languages, byte_gru.train(excerpts, labels, training))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, its mean probability over the text's bytes.

    Texts that are null or have no letters get ``und`` with score 0. Ties go to the first language.
    """
    if model.weights is None:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        # Column 0 represents "und". It is the argmax only when all other columns are also zero.
        probs = np.zeros((len(texts), 1 + len(model.languages)))
        for batch in pieces(texts):
            probs[batch, 1:] = byte_gru.predict_texts(
                model.weights, texts[batch].to_pylist()
            )
        names = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1))
        scores = pa.array(probs.max(axis=1).round(4))
        return pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])

    return predict(encode_utf8(F.when(text.rlike(_LETTER_PATTERN), text)))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns using ``predict_language``.

    Only the text column is read, without truncation. All rows are preserved, including duplicates
    and those with nulls in other columns. Empty input returns an empty DataFrame.
    """
    prediction = predict_language(F.col(text), model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose total score for ``wanted`` is at least ``min_score``.

    Each window of a text contributes its probability to the language that reaches
    ``MIN_WINDOW_CONFIDENCE`` in it, if any. The wanted languages together must also outscore the
    rest. A text that switches between wanted languages is therefore kept, while one with low
    confidence throughout is dropped. ``wanted`` defaults to all of the model's languages.

    Texts that are null or have no letters are always dropped. An untrained model keeps all other
    texts. Texts are not truncated, duplicate rows get the same result, and empty input returns an
    empty DataFrame.
    """
    has_letter = F.col(text).rlike(_LETTER_PATTERN)
    if model.weights is None:
        return docs.filter(has_letter)
    target_languages = set(model.languages if wanted is None else wanted) - {
        UNDETERMINED
    }
    is_target = np.array([name in target_languages for name in model.languages])

    @F.arrow_udf("boolean")
    def matches_target_languages(texts: pa.Array) -> pa.Array:
        confident_scores = np.zeros((len(texts), len(is_target)))
        for batch in pieces(texts):
            contents = texts[batch].to_pylist()
            confident_scores[batch] = byte_gru.predict_texts(
                model.weights, contents, MIN_WINDOW_CONFIDENCE
            )
        score = confident_scores @ is_target
        return pa.array((score >= min_score) & (score > confident_scores @ ~is_target))

    return docs.filter(has_letter & matches_target_languages(encode_utf8(text)))
