"""Read and write Hadoop SequenceFiles of text and integer records for legacy tools."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maps each Spark SQL type to the names of its Spark encoder and Hadoop Writable class.
RECORD_TYPES = {
    "string": ("STRING", "Text"),
    "int": ("INT", "IntWritable"),
    "bigint": ("LONG", "LongWritable"),
}


def _pair_encoder(jvm, record_types: list[tuple[str, str]]):
    encoders = jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(*(getattr(encoders, name)() for name, _ in record_types))


def _record_classes(jvm, record_types: list[tuple[str, str]]) -> list:
    return [
        getattr(jvm.org.apache.hadoop.io, name)._java_lang_class
        for _, name in record_types
    ]


def write_sequence_files(df: DataFrame, folder: str) -> None:
    """Write a DataFrame of two non-null columns (key, value) as SequenceFiles in a new folder.

    Rows stay in the JVM. ``RDD.saveAsSequenceFile`` would serialize them through Python, whose
    integers have no fixed width, and so would write small 64-bit values as 32-bit ones.
    """
    jvm = df.sparkSession._jvm
    record_types = [RECORD_TYPES[dtype] for _, dtype in df.dtypes]
    pair_rdd = getattr(df._jdf, "as")(_pair_encoder(jvm, record_types)).rdd()

    python_api = jvm.org.apache.spark.api.python
    converter = python_api.JavaToWritableConverter()
    writables = python_api.PythonHadoopUtil.convertRDD(
        pair_rdd, converter, converter
    ).toJavaRDD()
    hadoop = jvm.org.apache.hadoop
    jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(
        writables
    ).saveAsNewAPIHadoopFile(
        folder,
        *_record_classes(jvm, record_types),
        hadoop.mapreduce.lib.output.SequenceFileOutputFormat._java_lang_class,
    )


def read_sequence_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read SequenceFiles into a two-column (key, value) DataFrame."""
    writable_classes = _record_classes(spark._jvm, _kinds(schema))
    return pair_rdd_to_dataframe(
        spark, spark._jsc.sequenceFile(folder, *writable_classes), schema
    )


def pair_rdd_to_dataframe(
    spark: SparkSession, writables: JavaObject, schema: str
) -> DataFrame:
    """Convert a ``JavaPairRDD`` of Writables to a two-column DataFrame without leaving the JVM."""
    python_api = spark._jvm.org.apache.spark.api.python
    converter = python_api.WritableToJavaConverter(None)
    pair_rdd = python_api.PythonHadoopUtil.convertRDD(
        writables.rdd(), converter, converter
    )
    dataset = spark._jsparkSession.createDataset(
        pair_rdd, _pair_encoder(spark._jvm, _kinds(schema))
    )
    return DataFrame(dataset.toDF(), spark).toDF(*StructType.fromDDL(schema).names)


def _kinds(schema: str) -> list[tuple[str, str]]:
    return [
        RECORD_TYPES[field.dataType.simpleString()]
        for field in StructType.fromDDL(schema)
    ]
