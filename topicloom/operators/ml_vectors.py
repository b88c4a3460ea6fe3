"""Convert vectors and dictionaries to and from Spark ML types. Rows stay in the JVM."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from topicloom.sources.models import DICTIONARY_SCHEMA
from topicloom.workspace import BROADCAST_BYTES_CONF_KEY, SizedDataFrame

MAX_SIZE = 2**31 - 1
# Value of the ``VectorUDT`` type field for a sparse vector.
_SPARSE_VECTOR_TYPE = 0


def to_ml_vector(size: int) -> Column:
    """Build a ``SparseVector`` of dimension ``size`` from ``term_ids`` and ``weights``.

    Spark has no function that builds one from indices and values, but it can parse one from JSON,
    which round-trips doubles exactly.
    """
    if size > MAX_SIZE:
        raise ValueError(f"a vector of Spark ML has at most {MAX_SIZE} places")
    vector_struct = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).alias("type"),
        F.lit(size).alias("size"),
        F.col("term_ids").alias("indices"),
        F.col("weights").alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]


def from_ml_vectors(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace a sparse or dense vector column with ``term_ids`` and ``weights``, without rescaling.

    A null vector becomes empty arrays.
    """
    vector_struct = F.unwrap_udt(F.col(column))
    weights = F.coalesce(vector_struct["values"], F.array())
    term_ids = F.coalesce(
        vector_struct["indices"], F.transform(weights, lambda _, i: i)
    )
    new_columns = {"term_ids": term_ids.cast("array<long>"), "weights": weights}
    return df.withColumns(new_columns).drop(column)


def to_count_vectorizer(dictionary: SizedDataFrame) -> CountVectorizerModel:
    """Build a model that vectorizes ``terms`` into ``counts``, indexed by dictionary term id.

    Spark ML holds the vocabulary on the driver and broadcasts it, so the dictionary must fit within
    the broadcast limit. Term ids must be contiguous and start at 0.
    """
    if not dictionary.fits_broadcast:
        raise ValueError(
            f"the dictionary is larger than {BROADCAST_BYTES_CONF_KEY} allows"
        )
    ids = np.sort(dictionary.frame.select("term_id").toArrow()[0].to_numpy())
    if not len(ids) or not np.array_equal(ids, np.arange(len(ids))):
        raise ValueError("the term ids must run from 0 without a gap")
    # Avoid ``from_vocabulary``, which makes one Py4J call per term.
    sorted_terms = dictionary.frame.orderBy("term_id").select("term")
    jvm_spark = sorted_terms.sparkSession._jvm.org.apache.spark
    terms = getattr(sorted_terms._jdf, "as")(jvm_spark.sql.Encoders.STRING()).collect()
    model = CountVectorizerModel(jvm_spark.ml.feature.CountVectorizerModel(terms))
    model.set(model.vocabSize, len(ids))
    return model.setInputCol("terms").setOutputCol("counts")


def from_count_vectorizer(
    spark: SparkSession, model: CountVectorizerModel
) -> DataFrame:
    """Return the model's vocabulary as ``(term, term_id)``."""
    rows = [(term, term_id) for term_id, term in enumerate(model.vocabulary)]
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)
