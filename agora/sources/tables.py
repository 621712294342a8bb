"""Declared schemas and readers for the delivered tables.

Every reader takes the folder that holds the tables; a table ``name`` lives
at ``<folder>/<name>.parquet``.  The schemas are declared, not inferred, and
a file whose footer disagrees with the declaration fails the read instead of
silently reinterpreting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPEECHES_SCHEMA = T.StructType([
    T.StructField("speech_id", T.LongType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("sitting_date", T.DateType()),
    T.StructField("parliamentary_period", T.StringType()),
    T.StructField("parliamentary_session", T.StringType()),
    T.StructField("parliamentary_sitting", T.StringType()),
    T.StructField("political_party", T.StringType()),
    T.StructField("member_region", T.StringType()),
    T.StructField("member_gender", T.StringType()),
    T.StructField("roles", T.StringType()),
    T.StructField("speech", T.StringType()),
    T.StructField("cleaned_speech", T.ArrayType(T.StringType())),
    T.StructField("shard", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PARTIES_SCHEMA = T.StructType([
    T.StructField("party_name", T.StringType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("of_interest", T.BooleanType()),
    T.StructField("founded_year", T.IntegerType()),
])


class SchemaMismatch(ValueError):
    """Raised when a delivered file does not carry the declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  check: bool = True) -> DataFrame:
    """Read Parquet with a declared schema.

    With ``check`` the footer of every file (a metadata-only read) must list
    the same columns with the same types; otherwise :class:`SchemaMismatch`.
    """
    if check:
        for file in spark.read.parquet(path).inputFiles():
            found = spark.read.parquet(file).schema
            if _shape(found) != _shape(schema):
                raise SchemaMismatch(
                    f"{file}: expected {_shape(schema)}, found {_shape(found)}")
    return spark.read.schema(schema).parquet(path)


def read_speeches(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    return read_declared(spark, table_path(folder, "speeches"), SPEECHES_SCHEMA, check)


def read_stop_words(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    return read_declared(spark, table_path(folder, "stop_words"), STOP_WORDS_SCHEMA, check)


def read_parties(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    return read_declared(spark, table_path(folder, "parties"), PARTIES_SCHEMA, check)
