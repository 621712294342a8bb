"""Find benchmark passages in training text through a positional index.

The training documents are cut into words once and stored.  For each window
of benchmark words the terms are ordered by how often the documents hold them;
the index keeps the postings ``(term, row, position)`` of the terms that some
window needs first.  A search takes the posting list of a window's rarest
term, shifts it by the term's place in the window, intersects it with the
shifted list of the next rarest, and compares the few places left in full.
Allowing the second list some slack gives proximity matches instead.

Words are runs of a-z, 0-9 and characters beyond ASCII, after lower-casing
A-Z.  A null text has no words.  A benchmark item shorter than a window is one
window.  Documents are told apart by row, so repeated ids are safe.  With an
empty benchmark nothing is contaminated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.sizes import broadcast_if_small
from agora.operators.materialize import free_shuffles, materialize
from agora.session import scratch_path

WINDOW = 10
SLACK = 2
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, with only A-Z lower-cased."""
    ascii_only = lambda w: F.octet_length(w) == F.char_length(w)
    lowered = lambda w: F.when(ascii_only(w), F.lower(w)).otherwise(
        F.translate(w, string.ascii_uppercase, string.ascii_lowercase))
    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), ""), lowered)


def store_words(documents: DataFrame) -> DataFrame:
    """Write ``(row, doc_id, text_hash, n_words, words)`` once and read it back."""
    spark = documents.sparkSession
    path = scratch_path(spark, "document-words")
    words = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                             words_of(F.col("text")).alias("words"))
    (words.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash",
                  F.size("words").cast("long").alias("n_words"), "words").write.parquet(path))
    return spark.read.schema("row long, doc_id long, text_hash long, n_words long, words array<string>").parquet(path)


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(item_id, phrase)``: every run of ``size`` words of each item, once."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1))))
    return (items.select("item_id", "words", first.alias("first"))
            .select("item_id", F.slice("words", F.col("first"), size).alias("phrase")).distinct())


def plan_search(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(phrase, term, place, next_term, next_place)``: each phrase's two
    rarest terms; phrases with a term that no document holds are left out."""
    terms = phrases.select("phrase", F.posexplode("phrase").alias("place", "term"))
    wanted = broadcast_if_small(materialize(terms.select("term").distinct()))
    counts = words.select(F.explode("words").alias("term")).join(wanted, "term").groupBy("term").count()
    ranked = (terms.join(materialize(counts), "term").groupBy("phrase")
              .agg(F.array_sort(F.collect_list(F.struct("count", "term", "place"))).alias("ranked"))
              .where(F.size("ranked") == F.size("phrase")))
    rarest, following = F.col("ranked")[0], F.coalesce(F.try_element_at("ranked", F.lit(2)), F.col("ranked")[0])
    return ranked.select("phrase", rarest["term"].alias("term"), rarest["place"].alias("place"),
                         following["term"].alias("next_term"), following["place"].alias("next_place"))


def build_index(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Write the postings ``(term, row, position)`` of ``terms``."""
    spark = words.sparkSession
    path = scratch_path(spark, "postings")
    (words.select("row", F.posexplode("words").alias("position", "term")).join(broadcast_if_small(terms), "term")
     .select("term", "row", "position").write.parquet(path))
    return spark.read.schema("term string, row long, position int").parquet(path)


def find_phrases(words: DataFrame, phrases: DataFrame, slack: int = SLACK) -> DataFrame:
    """``(row, start, phrase, exact)``: where a phrase stands word for word,
    and where its two rarest terms stand within ``slack`` words of their
    places (``exact`` false)."""
    search = materialize(plan_search(words, phrases).withColumn("number", F.monotonically_increasing_id()))
    wanted = materialize(search.select(F.explode(F.array("term", "next_term")).alias("term")).distinct())
    index = build_index(words, wanted)
    # A phrase has many candidate places, so its number travels instead of its words.
    shifted = index.join(broadcast_if_small(search.drop("phrase")), "term").select(
        "row", "number", (F.col("position") - F.col("place")).alias("start"), "next_term", "next_place")
    shifts = F.explode(F.array(*[F.lit(d) for d in range(-slack, slack + 1)]))
    beside = shifted.withColumn("shift", shifts).withColumn(
        "position", F.col("start") + F.col("next_place") + F.col("shift"))
    near = (beside.join(index.withColumnRenamed("term", "next_term"), ["row", "next_term", "position"])
            .groupBy("row", "start", "number").agg(F.min(F.abs("shift")).alias("shift")))
    near = materialize(near.join(broadcast_if_small(search.select("number", "phrase")), "number").drop("number"))
    free_shuffles(words.sparkSession)
    rows = broadcast_if_small(materialize(near.where("shift = 0 AND start >= 0").select("row").distinct()))
    texts = words.select("row", "words").join(rows, "row", "left_semi")
    same = F.slice("words", F.col("start") + 1, F.size("phrase")) == F.col("phrase")
    exact = near.where("shift = 0 AND start >= 0").join(texts, "row").where(same).select("row", "start", "phrase")
    return near.select("row", "start", "phrase").join(
        exact.withColumn("exact", F.lit(True)), ["row", "start", "phrase"], "left").fillna(False, ["exact"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """One row a document: ``doc_id, text_hash, n_words, n_hit`` (words inside
    matched windows), ``items`` (sorted ids as strings) and ``n_near`` (items
    with at least a proximity match)."""
    words = store_words(documents)
    windows = materialize(benchmark_windows(benchmark, size))
    found = materialize(find_phrases(words, windows.select("phrase").distinct(), slack))
    exact = found.where("exact")
    covered = exact.select("row", F.explode(F.sequence("start", F.col("start") + F.size("phrase") - 1)).alias("at"))
    hits = covered.distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    held = (found.join(windows, "phrase").groupBy("row", F.col("item_id").cast("string").alias("item_id"))
            .agg(F.max("exact").alias("exact")).groupBy("row")
            .agg(F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
                 F.count("*").alias("n_near")))
    return (words.select("row", "doc_id", "text_hash", "n_words").join(held.join(hits, "row", "left"), "row", "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near")))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark window."""
    found = find_contamination(documents, benchmark).where("n_hit > 0").select("doc_id", "text_hash")
    same = F.col("own.doc_id").eqNullSafe(F.col("hit.doc_id")) & (F.xxhash64("own.text") == F.col("hit.text_hash"))
    return documents.alias("own").join(found.alias("hit"), same, "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items in every document."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")
