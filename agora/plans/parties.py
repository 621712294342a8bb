"""Jobs that tell parties and speakers apart, follow them over time or repair their names.

Each takes ``(spark, folder)`` like those of :mod:`agora.plans.jobs` and follows
the same cleaning rules.  The SQL constants state what the jobs return and are
compared with them by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.text import fold_name, text_words
from agora.operators.cleaning import clean_corpus, distinct_speeches
from agora.operators.drift import term_drift
from agora.operators.features import document_counts, fit_tfidf, term_frequencies, vocabulary
from agora.operators.materialize import materialize, materialize_bucketed
from agora.operators.neighbours import most_similar
from agora.operators.party_model import PartyModel, fit_party_model
from agora.plans import jobs
from agora.plans.sql import CLEAN_CTE, _lower, clean_cte, doc_tfidf_cte
from agora.sources.runs import input_fingerprint, open_run, results_path
from agora.sources.tables import read_parties, read_speeches, read_stop_words


def tokenize_speeches(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every speech's raw text, ready for the jobs that read tokens."""
    speeches = distinct_speeches(read_speeches(spark, folder).select("speech_id", "speech"))
    return speeches.select("speech_id", text_words("speech").alias("cleaned_speech"))


def conformed_speeches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Repair speaker names and party labels.

    ``speaker`` is the name without outer blanks in lower case; ``party`` is the listed
    party that the label equals, exactly or else so folded (of several the first
    by name), or null.  The whole repaired table is written under ``out``, and
    beside it, for review, the speeches whose label fits no party.
    """
    speeches, parties = read_speeches(spark, folder), read_parties(spark, folder)
    run = open_run(spark, out or results_path(spark, "conformed_speeches", folder), input_fingerprint([speeches, parties]))
    names = parties.groupBy(fold_name("party_name").alias("_fold")).agg(F.array_sort(F.collect_set("party_name")).alias("_names"))
    party = F.when(F.array_contains("_names", F.col("political_party")), F.col("political_party")).otherwise(F.col("_names")[0])
    repaired = (distinct_speeches(speeches).withColumn("_fold", fold_name("political_party")).join(names, "_fold", "left")
                .withColumn("speaker", fold_name("member_name")).withColumn("party", party).drop("_fold", "_names"))
    repaired.write.mode("overwrite").parquet(f"{run.data}/speeches")
    written = spark.read.schema(repaired.schema).parquet(f"{run.data}/speeches")
    written.where("party is null and political_party is not null").write.mode("overwrite").parquet(f"{run.data}/review")
    run.finish()
    return written.select("speech_id", "member_name", "political_party", "speaker", "party")


def train_party_model(spark: SparkSession, folder: str, path: str) -> None:
    """Fit the party classifier on all speeches of the classified parties and save it."""
    docs = materialize_bucketed(jobs._model_docs(spark, folder, True), "speech_id")
    fit_party_model(docs, *jobs.CLASSIFY_VOCAB).save(path)


def missing_party_predictions(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Predict the party of every speech delivered without one.

    ``model`` is the folder of a saved model; without it one is trained on the
    tables and saved first.  The predictions come from the saved tables alone.
    """
    if model is None:
        tables = [read_speeches(spark, folder), read_stop_words(spark, folder), read_parties(spark, folder)]
        run = open_run(spark, results_path(spark, "party_model", folder), input_fingerprint(tables, str(jobs.CLASSIFY_VOCAB)))
        train_party_model(spark, folder, run.data)
        run.finish()
        model = run.data
    unknown = read_speeches(spark, folder).where("political_party is null")
    docs = clean_corpus(unknown, read_stop_words(spark, folder), min_kept=2, min_token_len=3, columns=())
    return PartyModel.load(spark, model).predict(materialize_bucketed(docs, "speech_id"))


def similar_speakers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each speaker the ``k`` others whose speeches use the most similar vocabulary.

    Names are compared without outer blanks and in lower case.
    """
    docs = jobs._cleaned(spark, folder, columns=("member_name",))
    vocab, weights = fit_tfidf(docs, "kept", ["speech_id", "member_name"], (), *jobs.TOPIC_VOCAB, unique_docs=True)
    summed = (weights.withColumn("item", fold_name("member_name")).where("item is not null")
              .groupBy("item", F.col("term_id").alias("term")).agg(F.sum("weight").alias("weight")))
    return most_similar(summed, k).select(F.col("item").alias("speaker"), "rank", F.col("other").alias("other_speaker"), "similarity")


def party_term_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per party and parliamentary period, how each vocabulary term's share of the
    party's kept tokens changed since the party's previous period."""
    docs = jobs._cleaned(spark, folder, columns=("political_party", "parliamentary_period", "sitting_date"))
    tf = term_frequencies(docs, "kept", ["speech_id"])
    vocab = materialize(vocabulary(tf, document_counts(docs, ["speech_id"], unique=True), (), *jobs.TOPIC_VOCAB))
    return term_drift(docs, vocab, "political_party", "parliamentary_period", "sitting_date")


def shard_topic_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How many terms each topic of a shard shares with each corpus-wide topic."""
    own = jobs.shard_topics(spark, folder).groupBy("shard", "topic").agg(F.collect_set("term").alias("terms"))
    common = jobs.corpus_topics(spark, folder).groupBy("topic").agg(F.collect_set("term").alias("terms"))
    # The few corpus-wide topics, eight terms each, go to every row as one value.
    every = common.agg(F.collect_list(F.struct(F.col("topic").alias("number"), F.col("terms").alias("words"))).alias("all")).scalar()
    return own.withColumn("other", F.explode(every)).select(
        "shard", "topic", F.col("other.number").alias("corpus_topic"),
        F.size(F.array_intersect("terms", "other.words")).cast("long").alias("shared"))


CONFORMED_SPEECHES_SQL = f"""
WITH sp AS (SELECT DISTINCT ON (speech_id) speech_id, member_name, political_party FROM speeches),
folded AS (SELECT party_name, {_lower("trim(party_name, ' ')")} AS fold FROM parties)
SELECT speech_id, member_name, political_party, nullif({_lower("trim(member_name, ' ')")}, '') AS speaker,
       coalesce((SELECT min(party_name) FROM parties WHERE party_name = political_party),
                (SELECT min(party_name) FROM folded WHERE fold = {_lower("trim(political_party, ' ')")})) AS party
FROM sp
"""

MISSING_PARTY_PREDICTIONS_SQL = "WITH " + clean_cte(3) + f"""
, train AS (SELECT speech_id, political_party AS party FROM docs
            WHERE political_party IN (SELECT party_name FROM parties WHERE of_interest)),
n AS (SELECT count(*) AS n, count(DISTINCT party) AS c FROM train),
tf AS (SELECT speech_id, t, count(*) AS tf FROM kept_occ GROUP BY ALL),
vocab AS (SELECT t, ln(((SELECT n FROM n) + 1.0) / (count(*) + 1)) AS idf FROM tf JOIN train USING (speech_id)
          GROUP BY t HAVING count(*) <= 0.5 * (SELECT n FROM n) ORDER BY sum(tf) DESC, t LIMIT 5000),
x AS (SELECT speech_id, t, tf * idf AS x FROM tf JOIN vocab USING (t)),
s AS (SELECT party, t, sum(x) AS s FROM x JOIN train USING (speech_id) GROUP BY ALL),
class AS (SELECT party, count(*) AS n_c, ln((count(*) + 1.0) / (SELECT n + c FROM n)) AS prior FROM train GROUP BY party),
total AS (SELECT party, coalesce(sum(s), 0) + (SELECT count(*) FROM vocab) AS total FROM class LEFT JOIN s USING (party) GROUP BY party),
score AS (SELECT d.speech_id, c.party, c.n_c, any_value(c.prior) + coalesce(sum(x.x * ln((coalesce(s.s, 0) + 1) / total)), 0) AS score
          FROM docs d CROSS JOIN class c JOIN total USING (party) LEFT JOIN x ON x.speech_id = d.speech_id
          LEFT JOIN s ON s.t = x.t AND s.party = c.party
          WHERE d.political_party IS NULL GROUP BY ALL)
SELECT speech_id, party AS predicted_party FROM score
QUALIFY row_number() OVER (PARTITION BY speech_id ORDER BY score DESC, n_c DESC, party) = 1
"""

SIMILAR_SPEAKERS_SQL = f"WITH {CLEAN_CTE}, {doc_tfidf_cte()}" + f""",
v AS (SELECT {_lower("trim(member_name, ' ')")} AS speaker, term, sum(weight) AS x
      FROM w JOIN docs USING (speech_id) WHERE trim(member_name, ' ') <> '' GROUP BY ALL),
len AS (SELECT speaker, sqrt(sum(x * x)) AS len FROM v GROUP BY speaker),
pairs AS (SELECT a.speaker, b.speaker AS other_speaker, round(sum(a.x * b.x) / any_value(la.len * lb.len), 9) AS similarity
          FROM v a JOIN v b ON a.term = b.term AND a.speaker <> b.speaker
          JOIN len la ON la.speaker = a.speaker JOIN len lb ON lb.speaker = b.speaker GROUP BY ALL)
SELECT speaker, row_number() OVER (PARTITION BY speaker ORDER BY similarity DESC, other_speaker) AS rank, other_speaker, similarity
FROM pairs WHERE similarity > 0 QUALIFY rank <= 10
"""

PARTY_TERM_DRIFT_SQL = f"WITH {CLEAN_CTE}, {doc_tfidf_cte()}" + """,
d AS (SELECT docs.speech_id, docs.political_party AS p, docs.parliamentary_period AS q, sp.sitting_date FROM docs JOIN sp USING (speech_id)),
place AS (SELECT q, row_number() OVER (ORDER BY min(sitting_date), q) AS place FROM d GROUP BY q),
total AS (SELECT p, q, sum(n_kept) AS total FROM d JOIN kept_n USING (speech_id) GROUP BY ALL),
step AS (SELECT p, q, total, lag(q) OVER s AS before, lag(total) OVER s AS total_before
         FROM total JOIN place USING (q) WINDOW s AS (PARTITION BY p ORDER BY place)),
used AS (SELECT p, q, term, sum(tf) AS n FROM w JOIN d USING (speech_id) GROUP BY ALL),
keys AS (SELECT p, q, term FROM used UNION
         SELECT s.p, s.q, u.term FROM step s JOIN used u ON u.p IS NOT DISTINCT FROM s.p AND u.q = s.before)
SELECT k.p AS political_party, k.q AS parliamentary_period, k.term, s.before AS previous_period,
       coalesce(b.n, 0) / total_before AS previous_share, coalesce(a.n, 0) / total AS share, share - previous_share AS change
FROM keys k JOIN step s ON s.p IS NOT DISTINCT FROM k.p AND s.q = k.q AND s.before IS NOT NULL
LEFT JOIN used a ON a.p IS NOT DISTINCT FROM k.p AND a.q = k.q AND a.term = k.term
LEFT JOIN used b ON b.p IS NOT DISTINCT FROM k.p AND b.q = s.before AND b.term = k.term
"""
