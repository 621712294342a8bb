"""Reading deliveries and writing results."""

import pytest
from pyspark.sql import types as T

from agora.sources.sinks import read_by_scope, write_by_scope
from agora.sources.tables import SchemaMismatch, read_declared


def test_every_file_must_carry_the_declared_schema(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    path = str(tmp_path / "delivery")
    spark.createDataFrame([(1, "x")], schema).coalesce(1).write.parquet(path)
    assert read_declared(spark, path, schema).count() == 1
    spark.createDataFrame([(2,)], "a long").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, schema)


def test_csv_tells_null_from_an_empty_string(spark, tmp_path):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("party", T.StringType()),
                           T.StructField("shard", T.IntegerType())])
    rows = {("", "p", 1), (None, "p", 1), ("x", None, 2), ("x", "", 2)}
    path = str(tmp_path / "out")
    write_by_scope(spark.createDataFrame(sorted(rows, key=str), schema), path, ("shard",), "csv")
    assert {tuple(r) for r in read_by_scope(spark, path, schema, "csv").collect()} == rows
