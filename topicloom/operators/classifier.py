"""Nearest-centre text classification using a published model."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.scores import inverse_document_frequency
from topicloom.functions.tokens import ANALYSERS
from topicloom.operators.nearest import Centers
from topicloom.operators.vectorizer import Vectorizer
from topicloom.operators.vectors import Step, extended_schema, has_vector
from topicloom.sources.models import Model
from topicloom.workspace import run_concurrently, measure_size


class Classifier:
    """Classifies texts with a lazily loaded model that can be reused across DataFrames.

    Inputs have a ``text`` column and ``keys`` that identify a row. If the model can be
    broadcast, classification needs no shuffle. See ``Centers`` for ``off_driver``.
    """

    def __init__(self, model: Model, off_driver: bool = False):
        self.model = model
        self.off_driver = off_driver
        self.tokenizer = ANALYSERS[model.analyser]

    @cached_property
    def vectorizer(self) -> Vectorizer:
        """The model's vectorizer. Terms without a document frequency are treated as unknown."""
        idf = inverse_document_frequency(F.col("doc_count"), self.model.corpus_size)
        vocabulary = self.model.dictionary.join(self.model.frequencies, "term_id")
        return Vectorizer(
            measure_size(vocabulary.select("term", "term_id", idf.alias("idf")))
        )

    @cached_property
    def centers(self) -> Centers:
        return Centers(measure_size(self.model.centers), self.off_driver)

    def load(self) -> Classifier:
        """Load the dictionary and the centres concurrently."""
        spark = self.model.centers.sparkSession
        run_concurrently(spark, lambda: self.vectorizer.shipped, lambda: self.centers)
        return self

    def release(self) -> None:
        """Free the executors' copies of the dictionary and the centres."""
        self.centers.release()
        if self.vectorizer.shipped:
            self.vectorizer.shipped.unpersist()

    def vectors(self, texts: DataFrame, keys: list[str]) -> DataFrame:
        """Return unit vectors for the texts that contain at least one known term."""
        tokens = self.tokenizer(F.col("text"))
        return self.vectorizer.vectorize(texts, keys, tokens).filter(has_vector())

    def classify(
        self,
        texts: DataFrame,
        keys: list[str],
        passthrough_cols: Sequence[str] = (),
        tokenizer: Callable[[Column], Column] | None = None,
        tolerance: float = 0.0,
    ) -> DataFrame:
        """Classify texts, returning ``(keys, passthrough_cols, status, cluster_id, score)``.

        The score is the cosine distance. The status is ``ok``, ``no_known_terms``, or ``no_model``
        if the model has no centres. Texts are tokenized with the model's analyser unless
        ``tokenizer`` is given.
        """
        tokens = (tokenizer or self.tokenizer)(F.col("text"))
        retained_cols = [*keys, *passthrough_cols]
        steps = self.load().vectorizer.step(retained_cols), self.centers.step(
            [*retained_cols, "known"], tolerance
        )
        if all(steps):
            assignments = _vectorize_and_assign(
                texts.select(*retained_cols, tokens.alias("tokens")),
                retained_cols,
                *steps,
            )
        else:
            vectors = self.vectorizer.vectorize(texts, keys, tokens, passthrough_cols)
            assignments = self.centers.nearest(
                vectors.withColumn("known", has_vector()),
                keys,
                [*passthrough_cols, "known"],
                tolerance,
            )
        status = (
            F.when(~F.col("known"), "no_known_terms")
            .when(F.col("cluster_id").isNull(), "no_model")
            .otherwise("ok")
        )
        return assignments.select(
            *keys,
            *passthrough_cols,
            status.alias("status"),
            "cluster_id",
            F.col("distance").alias("score"),
        )


def _vectorize_and_assign(
    tokenized: DataFrame, kept: list[str], vectorize: Step, assign: Step
) -> DataFrame:
    """Fuse both steps into one ``mapInArrow`` so each task uses one Python worker, not two."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return assign(
            batch.append_column(
                "known", pc.greater(batch["term_ids"].value_lengths(), 0)
            )
            for batch in vectorize(batches)
        )

    schema = extended_schema(
        tokenized, kept, "known boolean, cluster_id long, distance double"
    )
    return tokenized.mapInArrow(classify, schema)
