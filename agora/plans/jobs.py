"""The jobs, one function per result, each ``(spark, folder) -> DataFrame``.

``folder`` holds the delivered tables as ``<name>.parquet``.  Jobs read
with declared schemas, clean the corpus once and build their result with
the operators of :mod:`agora.operators`.

Cleaning rules shared by all jobs: re-delivered rows (same ``speech_id``)
are one speech; tokens are normalised (:mod:`agora.functions.text`); the
*kept* tokens are those not on the stop list (lower-cased, untrimmed
lines); a *document* is a speech with at least two kept tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.text import drop_short_tokens, join_tokens, normalize_tokens
from agora.operators import classify, cleaning, cluster, profile
from agora.operators.cleaning import clean_corpus, distinct_speeches, speech_partitions
from agora.operators.features import document_counts, fit_tfidf, term_frequencies
from agora.operators.features import vocabulary as fit_vocabulary
from agora.operators.keywords import GROUP_KEYS, group_keywords
from agora.operators.keywords import group_term_weights as fit_group_weights
from agora.operators.materialize import materialize, materialize_bucketed, materialize_for_fit
from agora.operators.sampling import sample_by_scope, sample_rows, split_label
from agora.session import scratch_path
from agora.sources.runs import results_path
from agora.sources.tables import read_parties, read_speeches, read_stop_words

KEYS = ("shard", "member_name", "political_party")

# Settings of the four analyses: (max_df, vocabulary size).
TOPIC_VOCAB = (0.2, 8000)
KEYWORD_VOCAB = (0.3, 100)
CLASSIFY_VOCAB = (0.5, 5000)
CLUSTER_VOCAB = (0.5, 2000)
KEYWORD_THRESHOLD = 4.0


def _tables(spark: SparkSession, folder: str):
    return read_speeches(spark, folder), read_stop_words(spark, folder)


def _cleaned(spark: SparkSession, folder: str, min_kept: int = 2, **kw) -> DataFrame:
    """The cleaned corpus, materialised once for the job's branches; the
    size filter runs on the materialised rows so the token expressions are
    evaluated once."""
    speeches, stops = _tables(spark, folder)
    n = speech_partitions(speeches)
    corpus = materialize_bucketed(clean_corpus(speeches, stops, min_kept=0, partitions=n, **kw), "speech_id", n)
    return corpus.where(F.size("kept") >= min_kept) if min_kept else corpus


# ---------------------------------------------------------------- text

def stop_list(spark: SparkSession, folder: str) -> DataFrame:
    """The stop words: distinct lower-cased lines, untrimmed."""
    return cleaning.stop_list(read_stop_words(spark, folder))


def normalized_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every speech's normalised token array."""
    sp = distinct_speeches(read_speeches(spark, folder).select("speech_id", "cleaned_speech"))
    return sp.select("speech_id", normalize_tokens("cleaned_speech").alias("tokens"))


def short_token_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every speech's normalised tokens of at least three code points."""
    return normalized_tokens(spark, folder).select(
        "speech_id", drop_short_tokens("tokens", 3).alias("tokens"))


def stopword_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every speech's normalised tokens without stop words (may be empty)."""
    speeches, stops = _tables(spark, folder)
    return clean_corpus(speeches, stops, min_kept=0, columns=()).select("speech_id", "kept")


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned corpus: documents with their tokens and kept tokens."""
    return _cleaned(spark, folder).select("speech_id", *KEYS, "tokens", "kept")


def token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence of each document, with its position."""
    return profile.token_rows(_cleaned(spark, folder))


# ---------------------------------------------------------------- audits

def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the delivered table (every row), values that are null
    or hold a textual null marker."""
    return profile.null_audit(read_speeches(spark, folder))


def complete_speeches(spark: SparkSession, folder: str) -> DataFrame:
    """Speeches whose record has no null in any column."""
    sp = distinct_speeches(read_speeches(spark, folder))
    return profile.complete_rows(sp).select("speech_id", "member_name", "political_party")


def speaker_pattern_filter(spark: SparkSession, folder: str, pattern: str = "%%") -> DataFrame:
    """Speeches whose speaker name matches an SQL LIKE pattern."""
    sp = distinct_speeches(read_speeches(spark, folder).select("speech_id", "member_name"))
    return profile.like_filter(sp, "member_name", pattern)


def unknown_party_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Party labels that match no listed party exactly, with their counts."""
    sp = distinct_speeches(read_speeches(spark, folder).select("speech_id", "political_party"))
    return profile.unknown_labels(sp, read_parties(spark, folder))


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Party labels numbered by frequency (most frequent is 0)."""
    sp = distinct_speeches(read_speeches(spark, folder).select("speech_id", "political_party"))
    return profile.label_index(sp).select("political_party", "speeches", "label")


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: speeches, documents, tokens, kept tokens, distinct terms."""
    everything = _cleaned(spark, folder, min_kept=0, columns=("shard",))
    return profile.corpus_profile(everything, "shard")


def group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per (speaker, party): speeches, documents and document tokens."""
    speeches, stops = _tables(spark, folder)
    everything = clean_corpus(speeches, stops, min_kept=0, columns=GROUP_KEYS)
    return profile.group_sizes(everything, GROUP_KEYS)


# ---------------------------------------------------------------- sampling

def speech_sample(spark: SparkSession, folder: str, fraction: float = 0.1,
                  seed: str = "sample") -> DataFrame:
    """A reproducible Bernoulli sample of speeches."""
    sp = distinct_speeches(read_speeches(spark, folder).select("speech_id", "shard"))
    return sample_rows(sp, fraction, seed)


def sampled_corpus(spark: SparkSession, folder: str, fraction: float = 0.1,
                   seed: str = "corpus") -> DataFrame:
    """All speeches of shard 0 and a ``fraction`` sample of the others."""
    sp = distinct_speeches(read_speeches(spark, folder).select("speech_id", *KEYS))
    return sample_by_scope(sp, "shard", {0: 1.0}, fraction, seed)


def train_test_split(spark: SparkSession, folder: str, test_fraction: float = 0.25,
                     seed: str = "split") -> DataFrame:
    """Each speech labelled 'train' or 'test' (25%), disjoint and complete."""
    sp = distinct_speeches(read_speeches(spark, folder).select("speech_id"))
    return sp.select("speech_id", split_label(test_fraction, seed).alias("split"))


# ---------------------------------------------------------------- features

def _topic_tfidf(spark, folder, scope=()):
    docs = _cleaned(spark, folder, columns=tuple(scope))
    return fit_tfidf(docs, "kept", ["speech_id"], scope, *TOPIC_VOCAB, unique_docs=True)


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus vocabulary (8000 terms, ``max_df`` 0.2) over kept tokens."""
    vocab, _ = _topic_tfidf(spark, folder)
    return vocab.select("term_id", "term", "total_tf", "df")


def shard_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """A separate vocabulary per shard."""
    vocab, _ = _topic_tfidf(spark, folder, ("shard",))
    return vocab.select("shard", "term_id", "term", "total_tf", "df")


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each vocabulary term in each document."""
    _, w = _topic_tfidf(spark, folder)
    return w.select("speech_id", "term", "term_id", "tf")


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed IDF of each vocabulary term."""
    vocab, _ = _topic_tfidf(spark, folder)
    return vocab.select("term", "df", "idf")


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each document."""
    _, w = _topic_tfidf(spark, folder)
    return w.select("speech_id", "term", "weight")


def shard_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF with a vocabulary and IDF fitted on each shard separately."""
    _, w = _topic_tfidf(spark, folder, ("shard",))
    return w.select("shard", "speech_id", "term", "weight")


# ---------------------------------------------------------------- keywords

def _keywords(spark, folder, group_cols=GROUP_KEYS, scope=(), keep="below", min_terms=2,
              out_col="keywords"):
    corpus = _cleaned(spark, folder, columns=tuple(dict.fromkeys([*scope, *group_cols])))
    return group_keywords(corpus, group_cols, scope, "tokens", *KEYWORD_VOCAB,
                          KEYWORD_THRESHOLD, keep, min_terms, out_col)


def corpus_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Per (speaker, party) over the whole corpus: the group's vocabulary
    terms (100 terms, ``max_df`` 0.3) weighing below 4, in vocabulary
    order; groups with at least two such terms."""
    return _keywords(spark, folder)


def shard_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords per (speaker, party), each shard fitted separately."""
    return _keywords(spark, folder, scope=("shard",))


def party_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords per party over the whole corpus."""
    return _keywords(spark, folder, group_cols=("political_party",))


def period_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords per (speaker, party), each parliamentary period separately."""
    return _keywords(spark, folder, scope=("parliamentary_period",))


def group_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per (speaker, party): vocabulary terms weighing 4 or more."""
    return _keywords(spark, folder, keep="above", min_terms=1, out_col="top_terms")


def group_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF of every vocabulary term in every (speaker, party) group."""
    corpus = _cleaned(spark, folder, columns=GROUP_KEYS)
    _, w = fit_group_weights(corpus, GROUP_KEYS, (), "tokens", *KEYWORD_VOCAB)
    return w.select(*GROUP_KEYS, "term", "term_id", "tf", "weight")


# ---------------------------------------------------------------- model inputs

def _model_docs(spark: SparkSession, folder: str, of_interest: bool) -> DataFrame:
    """Documents of the classification (``of_interest``) or clustering
    jobs: tokens of 3+ code points, stop words removed, 2+ left."""
    speeches, stops = _tables(spark, folder)
    n = speech_partitions(speeches)
    docs = clean_corpus(speeches, stops, min_kept=0, min_token_len=3, columns=KEYS, partitions=n)
    if of_interest:
        parties = (read_parties(spark, folder).where(F.col("of_interest"))
                   .select(F.col("party_name").alias("political_party")))
        docs = docs.join(parties, "political_party", "left_semi")
        return docs.where(F.size("kept") >= 2)
    return materialize_bucketed(docs, "speech_id", n).where(F.size("kept") >= 2)


def _labelled(docs: DataFrame) -> DataFrame:
    """Attach the class label; the label table has one row per class."""
    labels = profile.label_index(docs).select("political_party", "label")
    return materialize_bucketed(docs.join(F.broadcast(labels), "political_party"), "speech_id")


def _party_model_inputs(spark, folder):
    docs = _labelled(_model_docs(spark, folder, True))
    vocab, w = fit_tfidf(docs, "kept", ["speech_id", "label"], (), *CLASSIFY_VOCAB,
                         unique_docs=True)
    return docs, materialize(vocab), w


def party_features(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled TF-IDF (5000 terms, ``max_df`` 0.5) of the classified
    parties' documents."""
    _, _, w = _party_model_inputs(spark, folder)
    return w.select("speech_id", "label", "term", "weight")


def _cluster_inputs(spark, folder):
    docs = _model_docs(spark, folder, False)
    vocab, w = fit_tfidf(docs, "kept", ["speech_id"], (), *CLUSTER_VOCAB, unique_docs=True)
    return docs, vocab, w


def cluster_features(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF (2000 terms, ``max_df`` 0.5) of all parties' documents."""
    _, _, w = _cluster_inputs(spark, folder)
    return w.select("speech_id", "term_id", "term", "weight")


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """The clustering features as dense vectors, each feature rescaled to
    [-1, 1] across documents (a constant feature becomes 0)."""
    from pyspark.ml.feature import MinMaxScaler
    from pyspark.ml.functions import vector_to_array

    from agora.operators.vectors import tfidf_vectors, vocabulary_lists

    docs, vocab, _ = _cluster_inputs(spark, folder)
    terms, idf = vocabulary_lists(vocab)
    vec = tfidf_vectors(docs.select("speech_id", "kept"), "kept", terms, idf, "tfidf")
    scaler = MinMaxScaler(min=-1.0, max=1.0, inputCol="tfidf", outputCol="scaled")
    scaled = scaler.fit(vec).transform(vec)
    return scaled.select("speech_id", vector_to_array("scaled").alias("features"))


def hashed_term_counts(spark: SparkSession, folder: str, num_buckets: int = 5000) -> DataFrame:
    """Kept-token counts of each document in ``num_buckets`` hashed buckets."""
    from agora.functions.hashing import bucket_of

    docs = _cleaned(spark, folder, columns=())
    tf = term_frequencies(docs, "kept", ["speech_id"])
    return (tf.withColumn("bucket", bucket_of("term", num_buckets))
            .groupBy("speech_id", "bucket").agg(F.sum("tf").alias("tf")))


# ---------------------------------------------------------------- stand-in clusters

def _standin_assignment(speeches: DataFrame) -> DataFrame:
    """A fixed speech-to-cluster assignment (shard mod 4) for checking
    the cluster profiles independently of any fitted model."""
    return speeches.withColumn("cluster", F.pmod(F.col("shard"), F.lit(4)).cast("int"))


def _assigned(spark, folder):
    sp = distinct_speeches(read_speeches(spark, folder)
                           .select("speech_id", "shard", "member_name", "political_party"))
    return _standin_assignment(sp)


def cluster_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stand-in cluster and speaker, speeches with a known speaker."""
    return cluster.member_counts(_assigned(spark, folder))


def cluster_party_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stand-in cluster and party, speeches with a known speaker."""
    return cluster.party_counts(_assigned(spark, folder))


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stand-in cluster: size, party speeches, distinct speakers and parties."""
    return cluster.cluster_summary(_assigned(spark, folder))


def cluster_party_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each speech with its stand-in cluster's non-null party count."""
    return cluster.cluster_party_window(_assigned(spark, folder))


def cluster_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Centroids of the clustering features under the stand-in clusters."""
    docs, _, w = _cluster_inputs(spark, folder)
    assigned = _standin_assignment(docs.select("speech_id", "shard"))
    return cluster.centroids(w, assigned)


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of the clustering features under the stand-in clusters."""
    docs, _, w = _cluster_inputs(spark, folder)
    assigned = _standin_assignment(docs.select("speech_id", "shard"))
    return cluster.silhouette(materialize(w), assigned)


# ---------------------------------------------------------------- Naive Bayes

def _fixed_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_test = F.col("speech_id") % 4 == 0
    return df.where(~is_test), df.where(is_test)


def naive_bayes_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes party predictions for the held-out documents
    (``speech_id mod 4 = 0``), trained on the rest."""
    docs, vocab, w = _party_model_inputs(spark, folder)
    classes = docs.select("label").distinct()
    train_docs, test_docs = _fixed_split(docs.select("speech_id", "label"))
    w = materialize(w.select("speech_id", "label", "term_id", "weight"))
    train, test = _fixed_split(w)
    return classify.naive_bayes_scores(train, test, train_docs, test_docs, classes, vocab)


def naive_bayes_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy and weighted F1 of the Naive Bayes predictions."""
    return classify.classification_metrics(naive_bayes_scores(spark, folder))


# ---------------------------------------------------------------- topics

def _topic_inputs(spark, folder, scope, extra=("political_party",)):
    docs = _cleaned(spark, folder, columns=tuple(dict.fromkeys([*scope, *extra])))
    tf = term_frequencies(docs, "kept", ["speech_id"], scope)
    n = document_counts(docs, ["speech_id"], scope, unique=True)
    vocab = materialize(fit_vocabulary(tf, n, scope, *TOPIC_VOCAB))
    return docs, tf, vocab


def _scope_fields(speeches_schema, scope):
    return [speeches_schema[c] for c in scope]


def topics(spark: SparkSession, folder: str, scope: tuple = (), out: str | None = None,
           resume: bool = False, k: int = 10, n_terms: int = 8) -> DataFrame:
    """Latent topics per scope: ``(scope..., topic, rank, term, weight, sigma)``.

    With ``out`` each scope's topics are written there as JSON lines as soon as
    that scope is factorised, and read back at the end.  A run that was stopped
    is continued without its finished scopes; a finished one is replaced, or
    with ``resume`` kept as long as the tables are unchanged
    (:mod:`agora.sources.runs`).
    """
    from agora.operators import topics as tp
    from agora.sources import sinks
    from agora.sources.runs import input_fingerprint, open_run
    from agora.sources.tables import SPEECHES_SCHEMA

    scope = tuple(scope)
    fields = _scope_fields(SPEECHES_SCHEMA, scope)
    run = None
    if out is not None:
        settings = f"topics {scope} {k} {n_terms} {TOPIC_VOCAB}"
        run = open_run(spark, out, input_fingerprint(_tables(spark, folder), settings), keep_finished=resume)
    if run is None or "finished" not in run.marks():
        docs, _, vocab = _topic_inputs(spark, folder, scope)
        scopes = tp.scope_values(docs, scope)
        if run is not None:
            scopes = run.unfinished(scopes)

        def write(pairs):
            if run is None:
                return
            rows = [row for scope_value, result in pairs
                    for row in tp.topic_rows(scope_value, result, n_terms)]
            frame = spark.createDataFrame(rows, T.StructType([*fields, *tp.TOPIC_FIELDS]))
            sinks.write_by_scope(frame.coalesce(1), run.data, scope, "json")
            for scope_value, _ in pairs:
                run.scope_done(scope_value)

        results = tp.factorise_scopes(spark, docs, vocab, scope, "kept", k, scopes=scopes,
                                      on_done=write)
        if run is None:
            return tp.topics_frame(spark, results, fields, n_terms)
        run.finish()
    schema = T.StructType([*tp.TOPIC_FIELDS, *fields])
    if not sinks.path_exists(spark, run.data):  # no scope, so nothing was written
        return spark.createDataFrame([], schema).select(*scope, *[f.name for f in tp.TOPIC_FIELDS])
    back = sinks.read_by_scope(spark, run.data, schema, "json")
    return back.select(*scope, *[f.name for f in tp.TOPIC_FIELDS])


def shard_topics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ten topics of eight terms per shard, written as JSON per shard."""
    return topics(spark, folder, ("shard",), out=out or results_path(spark, "shard_topics", folder))


def corpus_topics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ten topics of eight terms over the whole corpus, written as JSON."""
    return topics(spark, folder, (), out=out or results_path(spark, "corpus_topics", folder))


def period_topics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ten topics of eight terms per parliamentary period, one JSON folder
    per period."""
    return topics(spark, folder, ("parliamentary_period",),
                  out=out or results_path(spark, "period_topics", folder))


def shard_singular_values(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` largest singular values of each shard's TF-IDF matrix."""
    from agora.operators import topics as tp
    from agora.sources.tables import SPEECHES_SCHEMA

    scope = ("shard",)
    docs, _, vocab = _topic_inputs(spark, folder, scope)
    results = tp.factorise_scopes(spark, docs, vocab, scope, "kept", k)
    return tp.singular_values_frame(spark, results, _scope_fields(SPEECHES_SCHEMA, scope))


def speech_topic_weights(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each document's coordinates on its shard's topics (``x.v / sigma``)."""
    from agora.operators import topics as tp
    from agora.operators.features import tfidf as weigh
    from agora.sources.tables import SPEECHES_SCHEMA

    scope = ("shard",)
    fields = _scope_fields(SPEECHES_SCHEMA, scope)
    docs, tf, vocab = _topic_inputs(spark, folder, scope)
    results = tp.factorise_scopes(spark, docs, vocab, scope, "kept", k)
    factors = tp.right_factor_frame(spark, results, fields)
    sigmas = tp.singular_values_frame(spark, results, fields)
    weights = weigh(tf, vocab, scope)
    return tp.document_topics(weights, docs, factors, sigmas, scope)


# ---------------------------------------------------------------- linear SVM

def _party_vectors(docs: DataFrame, vocab: DataFrame, extra=()) -> DataFrame:
    """TF-IDF vectors of the labelled documents, staged for an iterative fit."""
    from agora.operators.vectors import tfidf_vectors, vocabulary_with_size

    terms, idf, n_docs = vocabulary_with_size(vocab)
    vec = tfidf_vectors(docs.select("speech_id", "label", "kept", *extra), "kept", terms, idf)
    return materialize_for_fit(vec.drop("kept"), n_docs)


def svm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest linear SVM party predictions for the held-out documents
    (``speech_id mod 4 = 0``), trained on the rest."""
    docs, vocab, _ = _party_model_inputs(spark, folder)
    vectors = _party_vectors(docs, vocab)
    train, test = _fixed_split(vectors)
    n_classes = docs.select("label").distinct().count()
    return classify.linear_svm_ovr(train, test, n_classes)


def svm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy and weighted F1 of the linear SVM predictions."""
    return classify.classification_metrics(svm_scores(spark, folder))


def party_classification(spark: SparkSession, folder: str, fraction: float = 0.1,
                         test_fraction: float = 0.25, seed: str = "corpus",
                         split_seed: str = "split") -> DataFrame:
    """Naive Bayes against one-vs-rest linear SVMs on the analysis corpus
    (all of shard 0, a ``fraction`` of the other shards): TF-IDF over the
    classified parties' documents, a random 75/25 split, both models fitted
    on the training part and each scored on its own test predictions."""
    from agora.functions.sampling import uniform

    speeches, stops = _tables(spark, folder)
    sampled = sample_by_scope(speeches, "shard", {0: 1.0}, fraction, seed)
    docs = clean_corpus(sampled, stops, min_kept=2, min_token_len=3, columns=KEYS)
    parties = (read_parties(spark, folder).where(F.col("of_interest"))
               .select(F.col("party_name").alias("political_party")))
    docs = _labelled(docs.join(parties, "political_party", "left_semi"))
    docs = materialize(docs.withColumn(
        "is_test", uniform(split_seed, "speech_id") < F.lit(float(test_fraction))))
    vocab, w = fit_tfidf(docs, "kept", ["speech_id", "label", "is_test"], (),
                         *CLASSIFY_VOCAB, unique_docs=True)
    vocab = materialize(vocab)
    w = materialize(w)
    classes = docs.select("label").distinct()
    n_classes = classes.count()
    d = docs.select("speech_id", "label", "is_test")
    train_docs, test_docs = d.where(~F.col("is_test")), d.where(F.col("is_test"))
    wl = w.select("speech_id", "label", "term_id", "weight", "is_test")
    nb = classify.naive_bayes_scores(wl.where(~F.col("is_test")), wl.where(F.col("is_test")),
                                     train_docs, test_docs, classes, vocab)
    vectors = _party_vectors(docs, vocab, extra=("is_test",))
    svm = classify.linear_svm_ovr(vectors.where(~F.col("is_test")),
                                  vectors.where(F.col("is_test")), n_classes)
    counts = d.agg(F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"))
    rows = []
    for name, pred in (("naive_bayes", nb), ("linear_svm", svm)):
        m = classify.classification_metrics(pred)
        rows.append(m.select(F.lit(name).alias("model"), "test_rows", "accuracy", "weighted_f1"))
    report = rows[0].unionByName(rows[1])
    return report.join(counts, how="left").select(
        "model", "train_rows", "test_rows", "accuracy", "weighted_f1")


# ---------------------------------------------------------------- clustering

CLUSTER_K = 4
CLUSTER_SEED = 1


def _sampled_cluster_docs(spark, folder, fraction=0.1, seed="corpus"):
    speeches, stops = _tables(spark, folder)
    sampled = sample_by_scope(speeches, "shard", {0: 1.0}, fraction, seed)
    docs = materialize_bucketed(
        clean_corpus(sampled, stops, min_kept=0, min_token_len=3, columns=KEYS), "speech_id")
    return docs.where(F.size("kept") >= 2)


def cluster_speeches(spark: SparkSession, folder: str, k: int = CLUSTER_K,
                     seed: int = CLUSTER_SEED):
    """Bisecting k-means over the analysis corpus.  Returns
    ``(assigned, weights)``: the documents with their ``cluster`` (ids
    0..c-1, every id used) and the long TF-IDF table (2000 terms,
    ``max_df`` 0.5) the clustering saw."""
    from pyspark.ml.clustering import BisectingKMeans

    from agora.operators.vectors import tfidf_vectors, vocabulary_with_size

    docs = _sampled_cluster_docs(spark, folder)
    vocab, w = fit_tfidf(docs, "kept", ["speech_id"], (), *CLUSTER_VOCAB, unique_docs=True)
    terms, idf, n_docs = vocabulary_with_size(materialize(vocab))
    vectors = materialize_for_fit(
        tfidf_vectors(docs.select("speech_id", "kept"), "kept", terms, idf).drop("kept"), n_docs)
    model = BisectingKMeans(k=k, seed=seed, featuresCol="features",
                            predictionCol="cluster").fit(vectors)
    raw = model.transform(vectors).select("speech_id", F.col("cluster").cast("int"))
    assigned = cluster.dense_cluster_ids(
        docs.select("speech_id", *KEYS).join(raw, "speech_id"))
    return materialize(assigned), materialize(w)


def speech_clustering(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cluster the analysis corpus into four groups and profile them.

    Returns one row per clustered document with its cluster.  Reports are
    written under ``out`` (a fresh folder in the checkpoint root by
    default): per cluster, speech counts by speaker (``members/``) and by
    party (``parties/``) as CSV with one folder per cluster, and a summary
    (``summary/``: cluster sizes with the mean silhouette) as JSON.
    """
    from agora.sources import sinks

    out = out or scratch_path(spark, "speech_clustering")
    assigned, w = cluster_speeches(spark, folder)
    sinks.write_by_scope(cluster.member_counts(assigned), f"{out}/members", ("cluster",), "csv")
    sinks.write_by_scope(cluster.party_counts(assigned), f"{out}/parties", ("cluster",), "csv")
    sil = cluster.silhouette(w, assigned).select("silhouette")
    summary = cluster.cluster_sizes(assigned).join(sil, how="left")
    sinks.write_by_scope(summary.coalesce(1), f"{out}/summary", (), "json")
    return assigned.select("speech_id", *KEYS, "cluster")


def cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Centre of each bisecting k-means cluster, term by term (the mean of
    the cluster's TF-IDF vectors, zero vectors included)."""
    assigned, w = cluster_speeches(spark, folder)
    return cluster.centroids(w, assigned)


# ---------------------------------------------------------------- sketches

def approx_party_speakers(spark: SparkSession, folder: str, rsd: float = 0.05) -> DataFrame:
    """Per party: exact distinct speeches and the HyperLogLog estimate of
    distinct speakers (relative standard deviation ``rsd``)."""
    sp = distinct_speeches(read_speeches(spark, folder)
                           .select("speech_id", "political_party", "member_name"))
    return sp.groupBy("political_party").agg(
        F.count(F.lit(1)).alias("exact_speeches"),
        F.approx_count_distinct("member_name", rsd).alias("speakers"))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per party: speeches and approximate median, 90th and 99th percentile
    of speech length in kept tokens."""
    from agora.operators.sketches import approx_quantiles_by

    speeches, stops = _tables(spark, folder)
    sp = clean_corpus(speeches, stops, min_kept=0, columns=("political_party",))
    lengths = sp.select("political_party", F.size("kept").alias("length"))
    q = approx_quantiles_by(lengths, ["political_party"], "length", [0.5, 0.9, 0.99],
                            ["q50", "q90", "q99"])
    return q.select("political_party", F.col("n").alias("speeches"), "q50", "q90", "q99")


def approx_frequent_terms(spark: SparkSession, folder: str, support: float = 0.001,
                          error: float = 0.0005) -> DataFrame:
    """Kept terms above ``support`` of all kept tokens of the documents,
    found with bounded memory per partition."""
    from agora.operators.sketches import heavy_hitters

    docs = clean_corpus(*_tables(spark, folder), min_kept=2, columns=())
    return heavy_hitters(docs.select(F.explode("kept").alias("term"), F.lit(1).alias("tf")), support, error)


# ---------------------------------------------------------------- exports

def keyword_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each shard's (speaker, party) keywords as CSV with a header, one
    folder per shard, keywords joined by commas; a rerun replaces them.
    Returns the exported rows, read back."""
    from agora.sources import sinks
    from agora.sources.runs import input_fingerprint, open_run

    settings = f"keywords {KEYWORD_VOCAB} {KEYWORD_THRESHOLD}"
    run = open_run(spark, out or results_path(spark, "keyword_export", folder),
                   input_fingerprint(_tables(spark, folder), settings))
    kw = shard_keywords(spark, folder).withColumn("keywords", join_tokens("keywords", ","))
    sinks.write_by_scope(kw, run.data, ("shard",), "csv")
    run.finish()
    schema = T.StructType([T.StructField("member_name", T.StringType()),
                           T.StructField("political_party", T.StringType()),
                           T.StructField("keywords", T.StringType()),
                           T.StructField("shard", T.IntegerType())])
    back = sinks.read_by_scope(spark, run.data, schema, "csv")
    return back.select("shard", "member_name", "political_party", "keywords")


def ingest_speeches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load delivered records (declared schema), quarantine rows without
    tokens, drop re-deliveries and merge the rest into a clean table
    partitioned by shard, the same one at every run.  Returns the clean table."""
    from agora.operators.ingest import ingest_batch

    out = out or results_path(spark, "ingest_speeches", folder)
    clean_path, _ = ingest_batch(spark, read_speeches(spark, folder), out)
    from agora.sources.tables import SPEECHES_SCHEMA
    return spark.read.schema(SPEECHES_SCHEMA).parquet(clean_path).select(
        *[f.name for f in SPEECHES_SCHEMA.fields])


# ---------------------------------------------------------------- further analyses

def group_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The (speaker, party) group documents as term counts: every token of
    the group's documents (stop words included) with its number of
    occurrences.  This is the multiset of a group document in long form,
    which stays bounded however many speeches one group has."""
    corpus = _cleaned(spark, folder, columns=GROUP_KEYS)
    return term_frequencies(corpus, "tokens", list(GROUP_KEYS))


def party_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Speakers recorded under more than one listed party: per (speaker,
    party) their speeches and first and last sitting day.  The per-speaker
    window runs over aggregated rows (one per party), never over speeches."""
    from pyspark.sql import Window

    sp = distinct_speeches(read_speeches(spark, folder).select(
        "speech_id", "member_name", "political_party", "sitting_date"))
    listed = read_parties(spark, folder).select(F.col("party_name").alias("political_party"))
    per = (sp.where(F.col("member_name").isNotNull())
           .join(listed, "political_party", "left_semi")
           .groupBy("member_name", "political_party")
           .agg(F.count(F.lit(1)).alias("speeches"),
                F.min("sitting_date").alias("first_sitting"),
                F.max("sitting_date").alias("last_sitting")))
    n_parties = F.count(F.lit(1)).over(Window.partitionBy("member_name"))
    return (per.withColumn("_n", n_parties).where(F.col("_n") > 1)
            .select("member_name", "political_party", "speeches", "first_sitting",
                    "last_sitting"))


def party_topic_profile(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per party, the mean coordinate of its documents on each corpus-wide
    topic (documents without vocabulary terms count as 0)."""
    from agora.operators import topics as tp
    from agora.operators.features import tfidf as weigh

    docs, tf, vocab = _topic_inputs(spark, folder, ())
    results = tp.factorise_scopes(spark, docs, vocab, (), "kept", k)
    factors = tp.right_factor_frame(spark, results, [])
    sigmas = tp.singular_values_frame(spark, results, [])
    coords = tp.document_topics(weigh(tf, vocab, ()), docs, factors, sigmas, ())
    parties = docs.select("speech_id", "political_party")
    return (coords.join(parties, "speech_id")
            .groupBy("political_party", "topic")
            .agg(F.count(F.lit(1)).alias("documents"), F.avg("weight").alias("mean_weight")))
