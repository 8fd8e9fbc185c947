"""Hadoop SequenceFiles of ``LongWritable`` keys and ``Text`` values.

Spark SQL has no SequenceFile source, and Python integers reach the JVM as
``IntWritable`` when small.  So the writable bytes are rendered by Spark SQL
(the 8-byte big-endian long; the variable-length size prefix and UTF-8 bytes
of the text) and written with Hadoop's binary SequenceFile output format,
which stores them under the declared ``LongWritable``/``Text`` classes with
block compression.  Reading back uses ``sequenceFile`` with those classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ship_package

_BINARY_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat"
_BYTES = "org.apache.hadoop.io.BytesWritable"
_LONG = "org.apache.hadoop.io.LongWritable"
_TEXT = "org.apache.hadoop.io.Text"
CODECS = {
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
}


def long_writable_bytes(c: Column) -> Column:
    """The 8-byte big-endian two's complement form of a BIGINT."""
    return F.unhex(F.lpad(F.hex(c.cast("long")), 16, "0"))


def _vint_bytes(n: Column) -> Column:
    """Hadoop's variable-length int encoding of a non-negative length."""
    hexed = F.hex(n.cast("long"))
    even = F.when(F.length(hexed) % 2 == 1, F.concat(F.lit("0"), hexed)).otherwise(hexed)
    nbytes = F.length(even) / 2
    prefix = F.lpad(F.hex((F.lit(256) - F.lit(112) - nbytes).cast("long")), 2, "0")
    multi = F.unhex(F.concat(F.substring(prefix, -2, 2), even))
    return F.when(n <= 127, F.unhex(F.lpad(F.hex(n.cast("long")), 2, "0"))).otherwise(multi)


def text_writable_bytes(c: Column) -> Column:
    """Serialized ``Text``: vint length then the UTF-8 bytes."""
    b = F.encode(c, "UTF-8")
    return F.concat(_vint_bytes(F.octet_length(b)), b)


def write_long_text(df: DataFrame, path: str, key: str, value: str, codec: str = "deflate") -> None:
    """Write (BIGINT key, STRING value) rows as block-compressed
    SequenceFiles; a null value is written as empty text."""
    ship_package(df.sparkSession)
    kv = df.select(
        long_writable_bytes(F.col(key)).alias("k"),
        text_writable_bytes(F.coalesce(F.col(value), F.lit(""))).alias("v"),
    )
    conf = {
        "mapreduce.output.seqbinaryoutputformat.key.class": _LONG,
        "mapreduce.output.seqbinaryoutputformat.value.class": _TEXT,
        "mapreduce.output.fileoutputformat.compress": "true",
        "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
        "mapreduce.output.fileoutputformat.compress.codec": CODECS[codec],
    }
    kv.rdd.map(lambda r: (r.k, r.v)).saveAsNewAPIHadoopFile(
        path, _BINARY_FORMAT, keyClass=_BYTES, valueClass=_BYTES, conf=conf
    )


def read_long_text(spark: SparkSession, path: str) -> DataFrame:
    """SequenceFiles of LongWritable/Text as (key BIGINT, value STRING)."""
    rdd = spark.sparkContext.sequenceFile(path, _LONG, _TEXT)
    return spark.createDataFrame(rdd, "key BIGINT, value STRING")
