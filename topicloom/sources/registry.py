"""Model registry that publishes models to three rotating slots.

    registry/
      slot-1/ slot-2/ slot-3/    dictionary, frequencies, centers, center_ids, ...
      manifests/00000001.json    one per published model

The manifest is written last and atomically makes the model current. A run that fails before then
has only modified an inactive slot, which the next run reuses. A registry supports a single writer
at a time.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.sources import files
from topicloom.sources.models import (
    CENTERS_SCHEMA,
    DICTIONARY_SCHEMA,
    FREQUENCIES_SCHEMA,
    Model,
    cluster_id_lines,
    read_published_model,
)
from topicloom.workspace import run_concurrently, save

# Round-robin order in which slots are assigned to published models.
SLOT_ORDER = (2, 1, 3)


class IncompleteModelError(ValueError):
    """Raised when a model's dictionary, frequencies or centroids table is empty."""


class ModelUnavailable(LookupError):
    """Raised when a model hasn't been published yet or its slot has been reused."""


@dataclass(frozen=True)
class Slot:
    """The output location reserved for a model that is being published."""

    sequence: int
    generation: int
    number: int
    folder: str


@dataclass(frozen=True)
class Manifest:
    """Artifact paths and tokenization and term-weighting settings of a published generation."""

    sequence: int
    generation: int
    slot: int
    corpus_size: int
    dictionary_file: str
    frequency_file: str
    centroid_file: str
    centroids: str
    analyser: str = "serving"


class Registry:
    """A file-based registry of published models."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def _manifest_names(self) -> list[str]:
        return files.list_names(self.spark, f"{self.folder}/manifests")

    def _read_manifest(self, name: str) -> Manifest:
        text = files.read_text(self.spark, f"{self.folder}/manifests/{name}")
        return Manifest(**json.loads(text))

    def manifests(self) -> list[Manifest]:
        """Return all manifests, oldest first."""
        return [self._read_manifest(name) for name in self._manifest_names()]

    def current(self) -> Manifest | None:
        """Return the latest manifest, or None if nothing has been published."""
        names = self._manifest_names()
        return self._read_manifest(names[-1]) if names else None

    def slot_folder(self, slot_number: int) -> str:
        return f"{self.folder}/slot-{slot_number}"

    def holds(self, manifest: Manifest) -> bool:
        """Return whether the manifest still owns its slot, i.e. no later publish has claimed it."""
        owner = files.read_text(self.spark, f"{self.slot_folder(manifest.slot)}/_OWNER")
        return owner == str(manifest.sequence)

    def load(self, manifest: Manifest) -> Model:
        """Load the model referenced by a manifest."""
        if not self.holds(manifest):
            raise ModelUnavailable(
                f"the slot of generation {manifest.generation} has been reused"
            )
        return Model(
            manifest.generation,
            self.spark.read.schema(DICTIONARY_SCHEMA).parquet(manifest.dictionary_file),
            self.spark.read.schema(FREQUENCIES_SCHEMA).parquet(manifest.frequency_file),
            self.spark.read.schema(CENTERS_SCHEMA).parquet(manifest.centroid_file),
            manifest.corpus_size,
            manifest.analyser,
        )

    def current_model(self) -> Model:
        """Load the model referenced by the latest manifest."""
        manifest = self.current()
        if manifest is None:
            raise ModelUnavailable(f"no model has been published to {self.folder}")
        return self.load(manifest)

    def tables(self) -> list[DataFrame]:
        """Return the dictionary, frequencies and centroids tables of all available models.

        Each table is a union across models, with an added ``generation`` column.
        """
        schemas = (DICTIONARY_SCHEMA, FREQUENCIES_SCHEMA, CENTERS_SCHEMA)
        tables = [
            self.spark.createDataFrame([], f"{schema}, generation long")
            for schema in schemas
        ]
        for model in map(self.load, filter(self.holds, self.manifests())):
            model_tables = (model.dictionary, model.frequencies, model.centers)
            with_generation = (
                df.withColumn("generation", F.lit(model.generation))
                for df in model_tables
            )
            tables = list(map(DataFrame.union, tables, with_generation))
        return tables

    def claim(self, generation: int | None = None) -> Slot:
        """Reserve the next slot for ``generation``, which defaults to the current one plus 1."""
        current = self.current()
        last_sequence = current.sequence if current else 0
        if generation is None:
            generation = current.generation + 1 if current else 1
        slot_number = SLOT_ORDER[last_sequence % len(SLOT_ORDER)]
        slot = Slot(
            last_sequence + 1, generation, slot_number, self.slot_folder(slot_number)
        )
        files.write_text(self.spark, f"{slot.folder}/_OWNER", str(slot.sequence))
        return slot

    def commit(self, slot: Slot, corpus_size: int, analyser: str) -> Manifest:
        """Write the manifest that makes the tables already saved in ``slot`` the current model."""
        manifest = Manifest(
            slot.sequence,
            slot.generation,
            slot.number,
            corpus_size,
            dictionary_file=f"{slot.folder}/dictionary",
            frequency_file=f"{slot.folder}/frequencies",
            centroid_file=f"{slot.folder}/centers",
            centroids=f"{slot.folder}/center_ids",
            analyser=analyser,
        )
        id_lines = cluster_id_lines(self.load(manifest).centers)
        id_lines.write.mode("overwrite").text(manifest.centroids)
        path = f"{self.folder}/manifests/{slot.sequence:08d}.json"
        files.write_text_atomic(self.spark, path, json.dumps(asdict(manifest)) + "\n")
        return manifest

    def publish(self, model: Model) -> Manifest:
        """Publish a model to the next slot. Republishing a generation is a no-op."""
        for manifest in self.manifests():
            if manifest.generation == model.generation:
                return manifest
        model_tables = (model.dictionary, model.frequencies, model.centers)
        if any(run_concurrently(self.spark, *(df.isEmpty for df in model_tables))):
            raise IncompleteModelError(
                f"generation {model.generation} lacks one of its three tables"
            )
        slot = self.claim(model.generation)
        run_concurrently(
            self.spark,
            lambda: save(model.dictionary, f"{slot.folder}/dictionary", "overwrite"),
            lambda: save(model.frequencies, f"{slot.folder}/frequencies", "overwrite"),
            lambda: save(model.centers, f"{slot.folder}/centers", "overwrite"),
        )
        return self.commit(slot, model.corpus_size, model.analyser)


def load_serving_model(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> Model:
    """Load the latest model from ``registry_dir`` if given, otherwise from the model tables."""
    if registry_dir:
        return Registry(spark, registry_dir).current_model()
    return read_published_model(spark, data_dir)
