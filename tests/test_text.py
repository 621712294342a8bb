"""Small fixed cases for token normalisation, stop words and audits."""

from agora.functions.text import drop_short_tokens, normalize_tokens, remove_stopwords
from agora.operators import profile
from agora.operators.cleaning import stop_list


def test_normalisation_cases(spark):
    rows = [(0, None), (1, []), (2, ["A", None, "b,C", ""]), (3, ["ΟΔΟΣ", "Νέα"])]
    df = spark.createDataFrame(rows, "id int, toks array<string>")
    out = df.select("id", normalize_tokens("toks").alias("t")).orderBy("id").collect()
    assert [r.t for r in out] == [[""], [""], ["a", "b", "c", ""], ["οδος", "νέα"]]
    short = df.select("id", drop_short_tokens(normalize_tokens("toks"), 3).alias("t"))
    assert [r.t for r in short.orderBy("id").collect()] == [[], [], [], ["οδος", "νέα"]]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["a", "x", "b", "x", "", "A"],)], "t array<string>")
    kept = df.select(remove_stopwords("t", ["x", ""]).alias("k")).first().k
    assert kept == ["a", "b", "A"]


def test_stop_list_lines_untrimmed(spark):
    lines = spark.createDataFrame(
        [(1, "ΛΟΓΟ"), (2, "λογο"), (3, "τελος\r"), (4, ""), (5, "τον "), (6, "# note")],
        "line_no int, line string")
    words = {r.word for r in stop_list(lines).collect()}
    assert words == {"λογο", "τελος\r", "", "τον ", "# note"}


def test_null_audit_markers(spark):
    vals = [(None,), ("NULL",), ("annulled",), ("Null",), ("",), ("ok",)]
    df = spark.createDataFrame(vals, "name string")
    assert profile.null_audit(df).first().flagged == 3


def test_label_index_order(spark):
    df = spark.createDataFrame([(x,) for x in "ccbbazzz"], "political_party string")
    got = {r.political_party: r.label for r in profile.label_index(df).collect()}
    assert got == {"z": 0.0, "b": 1.0, "c": 2.0, "a": 3.0}


def test_null_keys_form_groups(spark):
    from agora.operators.cluster import member_counts
    df = spark.createDataFrame([("m", None, 0), ("m", None, 0), (None, "p", 0)],
                               "member_name string, political_party string, cluster int")
    got = {r.member_name: r.n for r in member_counts(df).collect()}
    assert got == {"m": 2, None: 0}


def test_like_filter_without_escape(spark):
    df = spark.createDataFrame([("a\\b",), ("ab",), (None,), ("",)], "member_name string")
    assert profile.like_filter(df, "member_name", "%%").count() == 3
    assert [r[0] for r in profile.like_filter(df, "member_name", "a\\%").collect()] == ["a\\b"]
    assert profile.like_filter(df, "member_name", "_b").count() == 1


def test_scoped_csv_round_trip_keeps_blanks(spark, tmp_path):
    from pyspark.sql import types as T

    from agora.sources import sinks

    # Invented labels with leading and trailing blanks, a comma and a null.
    rows = [(0, " lead", 1), (0, "trail ", 2), (1, "a,b", 3), (1, None, 4)]
    schema = T.StructType([T.StructField("cluster", T.IntegerType()),
                           T.StructField("political_party", T.StringType()),
                           T.StructField("n", T.LongType())])
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "csv")
    sinks.write_by_scope(df, out, ("cluster",), "csv")
    back = sinks.read_by_scope(spark, out, T.StructType(schema.fields[1:] + schema.fields[:1]), "csv")
    got = sorted(((r.cluster, r.political_party, r.n) for r in back.collect()),
                 key=lambda r: (r[0], r[2]))
    assert got == sorted(rows, key=lambda r: (r[0], r[2]))
    sinks.write_by_scope(df.where("cluster = 1"), out, ("cluster",), "csv")
    again = sinks.read_by_scope(spark, out, back.schema, "csv")
    assert again.count() == 4
