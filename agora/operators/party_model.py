"""A multinomial Naive Bayes model of parties that is saved and loaded as tables.

``terms`` has one row per vocabulary term with the logarithms it adds to each class,
its IDF included; ``classes`` has one row per class in the order in which ties
are settled (more training speeches first, then by name).  Prediction reads
these two tables and nothing of the training data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.operators.features import fit_tfidf, term_frequencies
from agora.operators.materialize import materialize


@dataclass
class PartyModel:
    """Fitted tables: ``terms(term, logs)`` and ``classes(position, name, prior)``."""

    terms: DataFrame
    classes: DataFrame

    def save(self, path: str) -> None:
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")
        self.classes.write.mode("overwrite").parquet(f"{path}/classes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PartyModel:
        return cls(spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/classes"))

    def predict(self, docs: DataFrame, terms_col: str = "kept", key: str = "speech_id") -> DataFrame:
        """``(key, predicted_party)`` for every document.

        One without known terms gets the most frequent class.  A model fitted on
        nothing predicts null.
        """
        classes = self.classes.orderBy("position").collect()  # one row a party
        if not classes:
            return docs.select(key, F.lit(None).cast("string").alias("predicted_party"))
        tf = term_frequencies(docs, terms_col, [key])
        # The vocabulary is bounded by the size it was fitted with.
        sums = tf.join(F.broadcast(self.terms), "term").groupBy(key).agg(
            *[F.sum(F.col("tf") * F.col("logs")[i]).alias(f"sum_{i}") for i in range(len(classes))])
        scores = F.array(*[F.coalesce(F.col(f"sum_{i}"), F.lit(0.0)) + F.lit(row["prior"]) for i, row in enumerate(classes)])
        best = F.array_position(scores, F.array_max(scores)).cast("int")
        names = F.array(*[F.lit(row["name"]) for row in classes])
        return docs.select(key).join(sums, key, "left").select(key, F.element_at(names, best).alias("predicted_party"))


def fit_party_model(docs: DataFrame, max_df: float, size: int, label_col: str = "political_party",
                    terms_col: str = "kept", key: str = "speech_id") -> PartyModel:
    """Fit on every row of ``docs`` with add-one smoothing over TF-IDF weights."""
    vocab, weights = fit_tfidf(docs, terms_col, [key, label_col], (), max_df, size, unique_docs=True)
    vocab = materialize(vocab)
    sums = materialize(weights.groupBy(label_col, "term").agg(F.sum("weight").alias("s")))
    order = Window.orderBy(F.desc("n"), "name")
    counted = materialize(docs.groupBy(F.col(label_col).alias("name")).agg(F.count("*").alias("n")))
    totals = sums.groupBy(F.col(label_col).alias("name")).agg(F.sum("s").alias("total"))
    classes = counted.join(totals, "name", "left").withColumn("position", F.row_number().over(order) - 1)
    rows = classes.orderBy("position").collect()  # one row a party
    n_docs, n_terms = sum(r["n"] for r in rows), vocab.count()
    by_class = sums.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct(label_col, "s"))).alias("sums"))
    logs = [F.log((F.coalesce(F.col("sums")[r["name"]], F.lit(0.0)) + 1) / F.lit((r["total"] or 0.0) + n_terms)) * F.col("idf") for r in rows]
    terms = vocab.join(by_class, "term").select("term", F.array(*logs).cast("array<double>").alias("logs"))
    prior = F.log((F.col("n") + 1) / F.lit(float(n_docs + len(rows))))
    return PartyModel(terms, classes.select("position", "name", prior.alias("prior")))
