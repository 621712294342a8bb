"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

The tables are expected as views named ``speeches``, ``stop_words`` and
``parties``.  The queries restate each job's rules independently of the
Spark code and are used by the test-suite to check the jobs.

DuckDB lower-cases a capital sigma to the medial form everywhere, while the
jobs follow Java's Unicode rule (word-final capital sigma becomes the final
form); ``SIGMA_FIX`` applies that rule before ``lower``.
"""

from __future__ import annotations

SIGMA_FIX = r"regexp_replace({x}, '([\p{{L}}\p{{M}}])Σ([^\p{{L}}\p{{M}}]|$)', '\1ς\2', 'g')"


def _lower(x: str) -> str:
    return "lower(" + SIGMA_FIX.format(x=x) + ")"


def clean_cte(min_len: int | None = None, of_interest: bool = False) -> str:
    """CTEs ``stops``, ``sp`` (distinct speeches), ``tok`` (normalised
    tokens, only those of ``min_len``+ code points when given, speeches
    left with none dropped), ``occ``/``kept_occ`` (token occurrences with
    1-based positions), ``kept_n`` and ``docs`` (2+ kept tokens; with
    ``of_interest`` only the classified parties)."""
    norm = "string_split(" + _lower("coalesce(array_to_string(cleaned_speech, ','), '')") + ", ',')"
    if min_len:
        tokens = f"list_filter({norm}, lambda x: length(x) >= {min_len})"
        keep = "WHERE len(tokens) > 0"
    else:
        tokens, keep = norm, ""
    party = ("AND political_party IN (SELECT party_name FROM parties WHERE of_interest)"
             if of_interest else "")
    return f"""
stops AS (SELECT DISTINCT {_lower('line')} AS word FROM stop_words),
sp AS (SELECT DISTINCT ON (speech_id) * FROM speeches),
tok AS (
  SELECT * FROM (
    SELECT speech_id, shard, member_name, political_party, parliamentary_period,
           {tokens} AS tokens
    FROM sp) {keep}),
occ AS (
  SELECT speech_id, unnest(tokens) AS t, generate_subscripts(tokens, 1) AS pos
  FROM tok),
kept_occ AS (SELECT * FROM occ WHERE t NOT IN (SELECT word FROM stops)),
kept_n AS (SELECT speech_id, count(*) AS n_kept FROM kept_occ GROUP BY speech_id),
docs AS (
  SELECT tok.* FROM tok JOIN kept_n USING (speech_id) WHERE n_kept >= 2 {party})
"""


# Distinct speeches with normalised tokens and the number of kept tokens.
CLEAN_CTE = clean_cte()


def _keywords_tail(g, out_col, cmp, threshold, min_terms, weights_only):
    if weights_only:
        return (f"SELECT {g}, term, term_id::INTEGER AS term_id, tf, weight FROM w")
    return (f"SELECT {g}, list(term ORDER BY term_id) AS {out_col}\n"
            f"FROM w WHERE weight {cmp} {threshold}\n"
            f"GROUP BY ALL HAVING count(*) >= {min_terms}")


def keywords_sql(group_cols: list[str], scope_cols: list[str] = (),
                 max_df: float = 0.3, size: int = 100, threshold: float = 4.0,
                 keep: str = "below", min_terms: int = 2,
                 out_col: str = "keywords", weights_only: bool = False) -> str:
    """Keywords of group documents (terms: all normalised tokens)."""
    scope = list(scope_cols)
    g = ", ".join(scope + group_cols)
    s_sel = ", ".join(scope) + ", " if scope else ""
    s_part = "PARTITION BY " + ", ".join(scope) if scope else ""
    s_join = "USING (" + ", ".join(scope) + ")" if scope else "ON TRUE"
    s_join_term = "USING (" + ", ".join(scope + ["term"]) + ")"
    cmp = "<" if keep == "below" else ">="
    return f"""
WITH {CLEAN_CTE},
gt AS (
  SELECT {g}, u.t AS term, count(*) AS tf
  FROM docs, unnest(tokens) AS u(t) GROUP BY ALL),
n AS (SELECT {s_sel} count(*) AS n FROM (SELECT DISTINCT {g} FROM docs) GROUP BY ALL),
stats AS (SELECT {s_sel} term, sum(tf) AS total, count(*) AS df FROM gt GROUP BY ALL),
vocab AS (
  SELECT {s_sel} term, df, n.n AS n,
         row_number() OVER ({s_part} ORDER BY total DESC, term) - 1 AS term_id
  FROM stats JOIN n {s_join}
  WHERE df <= {max_df} * n.n
  QUALIFY term_id < {size}),
w AS (
  SELECT gt.*, v.term_id, gt.tf * ln((v.n + 1.0) / (v.df + 1.0)) AS weight
  FROM gt JOIN vocab v {s_join_term})
{_keywords_tail(g, out_col, cmp, threshold, min_terms, weights_only)}"""


CORPUS_KEYWORDS_SQL = keywords_sql(["member_name", "political_party"])

KEPT_LISTS_CTE = """
kept_lists AS (SELECT speech_id, list(t ORDER BY pos) AS kept FROM kept_occ GROUP BY speech_id)
"""


def _with(*extra: str) -> str:
    return "WITH " + ",\n".join([CLEAN_CTE, *extra])


STOP_LIST_SQL = _with() + "SELECT word FROM stops"

NORMALIZED_TOKENS_SQL = _with() + "SELECT speech_id, tokens FROM tok"

SHORT_TOKEN_FILTER_SQL = _with() + \
    "SELECT speech_id, list_filter(tokens, lambda x: length(x) >= 3) AS tokens FROM tok"

STOPWORD_REMOVAL_SQL = _with(KEPT_LISTS_CTE) + """
SELECT speech_id, coalesce(kept, []::VARCHAR[]) AS kept
FROM tok LEFT JOIN kept_lists USING (speech_id)
"""

CLEAN_TOKENS_SQL = _with(KEPT_LISTS_CTE) + """
SELECT speech_id, shard, member_name, political_party, tokens, kept
FROM docs JOIN kept_lists USING (speech_id)
"""

TOKEN_ROWS_SQL = _with() + """
SELECT occ.speech_id, occ.pos::INTEGER AS position, docs.member_name, occ.t AS token
FROM occ JOIN docs USING (speech_id)
"""

_STRING_COLS = ["member_name", "parliamentary_period", "parliamentary_session",
                "parliamentary_sitting", "political_party", "member_region",
                "member_gender", "roles", "speech"]
_OTHER_COLS = ["speech_id", "sitting_date", "cleaned_speech", "shard", "ingested_at"]

NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} LIKE '%NULL%' "
     f"OR {c} LIKE '%null%') AS flagged FROM speeches" for c in _STRING_COLS]
    + [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS flagged "
       f"FROM speeches" for c in _OTHER_COLS])

COMPLETE_SPEECHES_SQL = """
SELECT speech_id, member_name, political_party
FROM (SELECT DISTINCT ON (speech_id) * FROM speeches)
WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _STRING_COLS + _OTHER_COLS)

SPEAKER_PATTERN_FILTER_SQL = """
SELECT speech_id, member_name
FROM (SELECT DISTINCT ON (speech_id) * FROM speeches)
WHERE member_name LIKE '%%'
"""

UNKNOWN_PARTY_LABELS_SQL = """
SELECT political_party, count(*) AS speeches
FROM (SELECT DISTINCT ON (speech_id) * FROM speeches)
WHERE political_party IS NOT NULL
  AND political_party NOT IN (SELECT party_name FROM parties)
GROUP BY political_party
"""

LABEL_INDEX_SQL = """
SELECT political_party, speeches,
       (row_number() OVER (ORDER BY speeches DESC, political_party) - 1)::DOUBLE AS label
FROM (SELECT political_party, count(*) AS speeches
      FROM (SELECT DISTINCT ON (speech_id) * FROM speeches)
      WHERE political_party IS NOT NULL GROUP BY political_party)
"""

CORPUS_PROFILE_SQL = _with() + """,
per AS (
  SELECT tok.shard, tok.speech_id, len(tok.tokens) AS n_tok, coalesce(k.n_kept, 0) AS n_kept
  FROM tok LEFT JOIN kept_n k USING (speech_id)),
terms AS (
  SELECT d.shard, count(DISTINCT ko.t) AS terms
  FROM kept_occ ko JOIN docs d USING (speech_id) GROUP BY d.shard)
SELECT per.shard, count(*) AS speeches,
       count(*) FILTER (WHERE n_kept >= 2) AS kept_speeches,
       sum(n_tok)::BIGINT AS tokens,
       coalesce(sum(n_kept) FILTER (WHERE n_kept >= 2), 0)::BIGINT AS kept_tokens,
       coalesce(any_value(terms.terms), 0)::BIGINT AS terms
FROM per LEFT JOIN terms USING (shard)
GROUP BY per.shard
"""

GROUP_SIZES_SQL = _with() + """
SELECT member_name, political_party, count(*) AS speeches,
       count(*) FILTER (WHERE coalesce(k.n_kept, 0) >= 2) AS kept_speeches,
       coalesce(sum(len(tokens)) FILTER (WHERE coalesce(k.n_kept, 0) >= 2), 0)::BIGINT AS tokens
FROM tok LEFT JOIN kept_n k USING (speech_id)
GROUP BY member_name, political_party
"""


def _draw(seed: str) -> str:
    return (f"(('0x' || substr(md5('{seed}:' || speech_id::VARCHAR), 1, 8))::UBIGINT "
            f"/ 4294967296.0)")


SPEECH_SAMPLE_SQL = f"""
SELECT speech_id, shard FROM (SELECT DISTINCT ON (speech_id) * FROM speeches)
WHERE {_draw('sample')} < 0.1
"""

SAMPLED_CORPUS_SQL = f"""
SELECT speech_id, shard, member_name, political_party
FROM (SELECT DISTINCT ON (speech_id) * FROM speeches)
WHERE {_draw('corpus')} < CASE WHEN shard = 0 THEN 1.0 ELSE 0.1 END
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT speech_id, CASE WHEN {_draw('split')} < 0.25 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT ON (speech_id) * FROM speeches)
"""


def doc_tfidf_cte(scope_cols=(), max_df: float = 0.2, size: int = 8000,
                  docs: str = "docs", terms: str = "kept_occ") -> str:
    """CTEs ``dt`` (doc, term, tf), ``vocab`` and ``w`` for speech
    documents whose terms are the occurrences in ``terms``."""
    scope = list(scope_cols)
    s_sel = "".join(f"d.{c}, " for c in scope)
    s_plain = "".join(f"{c}, " for c in scope)
    s_part = "PARTITION BY " + ", ".join(scope) if scope else ""
    s_join = "USING (" + ", ".join(scope) + ")" if scope else "ON TRUE"
    return f"""
dt AS (
  SELECT {s_sel} o.speech_id, o.t AS term, count(*) AS tf
  FROM {terms} o JOIN {docs} d USING (speech_id) GROUP BY ALL),
n AS (SELECT {s_plain} count(*) AS n FROM {docs} GROUP BY ALL),
stats AS (SELECT {s_plain} term, sum(tf) AS total_tf, count(*) AS df FROM dt GROUP BY ALL),
vocab AS (
  SELECT {s_plain} term, total_tf, df, n.n AS n,
         (row_number() OVER ({s_part} ORDER BY total_tf DESC, term) - 1)::INTEGER AS term_id,
         ln((n.n + 1.0) / (df + 1.0)) AS idf
  FROM stats JOIN n {s_join}
  WHERE df <= {max_df} * n.n
  QUALIFY term_id < {size}),
w AS (
  SELECT dt.*, v.term_id, dt.tf * v.idf AS weight
  FROM dt JOIN vocab v USING ({s_plain} term))
"""


VOCABULARY_SQL = _with(doc_tfidf_cte()) + \
    "SELECT term_id, term, total_tf, df FROM vocab"
SHARD_VOCABULARY_SQL = _with(doc_tfidf_cte(["shard"])) + \
    "SELECT shard, term_id, term, total_tf, df FROM vocab"
TERM_COUNTS_SQL = _with(doc_tfidf_cte()) + \
    "SELECT speech_id, term, term_id, tf FROM w"
IDF_WEIGHTS_SQL = _with(doc_tfidf_cte()) + "SELECT term, df, idf FROM vocab"
TFIDF_WEIGHTS_SQL = _with(doc_tfidf_cte()) + "SELECT speech_id, term, weight FROM w"
SHARD_TFIDF_SQL = _with(doc_tfidf_cte(["shard"])) + \
    "SELECT shard, speech_id, term, weight FROM w"

SHARD_KEYWORDS_SQL = keywords_sql(["member_name", "political_party"], ["shard"])
PARTY_KEYWORDS_SQL = keywords_sql(["political_party"])
PERIOD_KEYWORDS_SQL = keywords_sql(["member_name", "political_party"],
                                   ["parliamentary_period"])
GROUP_TOP_TERMS_SQL = keywords_sql(["member_name", "political_party"], keep="above",
                                   min_terms=1, out_col="top_terms")
GROUP_TERM_WEIGHTS_SQL = keywords_sql(["member_name", "political_party"], weights_only=True)


def _with_clean(clean: str, *extra: str) -> str:
    return "WITH " + ",\n".join([clean, *extra])


_PARTY = clean_cte(3, of_interest=True)
_CLUSTER = clean_cte(3)

_LABELS_CTE = """
labels AS (
  SELECT political_party,
         (row_number() OVER (ORDER BY count(*) DESC, political_party) - 1)::DOUBLE AS label
  FROM docs GROUP BY political_party)
"""

PARTY_FEATURES_SQL = _with_clean(_PARTY, _LABELS_CTE, doc_tfidf_cte((), 0.5, 5000)) + """
SELECT w.speech_id, l.label, w.term, w.weight
FROM w JOIN docs USING (speech_id) JOIN labels l USING (political_party)
"""

CLUSTER_FEATURES_SQL = _with_clean(_CLUSTER, doc_tfidf_cte((), 0.5, 2000)) + \
    "SELECT speech_id, term_id, term, weight FROM w"

_ASSIGNED = "(SELECT *, (shard % 4)::INTEGER AS cluster FROM (SELECT DISTINCT ON (speech_id) * FROM speeches))"

CLUSTER_MEMBER_COUNTS_SQL = f"""
SELECT cluster, member_name, count(member_name) AS n FROM {_ASSIGNED} GROUP BY ALL
"""

CLUSTER_PARTY_COUNTS_SQL = f"""
SELECT cluster, political_party, count(member_name) AS n FROM {_ASSIGNED} GROUP BY ALL
"""

CLUSTER_SUMMARY_SQL = f"""
SELECT cluster, count(*) AS speeches, count(political_party) AS party_speeches,
       count(DISTINCT member_name) AS members, count(DISTINCT political_party) AS parties
FROM {_ASSIGNED} GROUP BY cluster
"""

CLUSTER_PARTY_WINDOW_SQL = f"""
SELECT speech_id, cluster, political_party,
       count(political_party) OVER (PARTITION BY cluster) AS cluster_party_count
FROM {_ASSIGNED}
ORDER BY political_party ASC NULLS FIRST
"""

_STANDIN = """
asg AS (SELECT speech_id, (shard % 4)::INTEGER AS cluster FROM docs),
sizes AS (SELECT cluster, count(*) AS n_c FROM asg GROUP BY cluster)
"""

CLUSTER_CENTROIDS_SQL = _with_clean(_CLUSTER, doc_tfidf_cte((), 0.5, 2000), _STANDIN) + """
SELECT cluster, term, sum(weight) / any_value(n_c) AS value
FROM w JOIN asg USING (speech_id) JOIN sizes USING (cluster)
GROUP BY cluster, term
HAVING sum(weight) <> 0
"""

CLUSTER_SILHOUETTE_SQL = _with_clean(_CLUSTER, doc_tfidf_cte((), 0.5, 2000), _STANDIN) + """,
x2 AS (SELECT asg.speech_id, asg.cluster, coalesce(sum(weight * weight), 0) AS x2
       FROM asg LEFT JOIN w USING (speech_id) GROUP BY ALL),
cstat AS (SELECT cluster, count(*) AS n_c, sum(x2) AS y2 FROM x2 GROUP BY cluster),
csum AS (SELECT cluster, term, sum(weight) AS s FROM w JOIN asg USING (speech_id) GROUP BY ALL),
dots AS (SELECT w.speech_id, c.cluster AS other, sum(w.weight * c.s) AS dot
         FROM w JOIN csum c USING (term) GROUP BY ALL),
d AS (
  SELECT x.speech_id, x.cluster, c.cluster AS other, c.n_c,
         x.x2 + c.y2 / c.n_c - 2 * coalesce(dt.dot, 0) / c.n_c AS dist
  FROM x2 x CROSS JOIN cstat c
  LEFT JOIN dots dt ON dt.speech_id = x.speech_id AND dt.other = c.cluster),
ab AS (
  SELECT speech_id,
         max(CASE WHEN other = cluster THEN dist * n_c / (n_c - 1) END) AS a,
         max(CASE WHEN other = cluster THEN n_c END) AS n_own,
         min(CASE WHEN other <> cluster THEN dist END) AS b
  FROM d GROUP BY speech_id)
SELECT count(*) AS speeches, (SELECT count(*) FROM cstat) AS clusters,
       avg(CASE WHEN n_own <= 1 OR b IS NULL THEN 0
                WHEN a = 0 AND b = 0 THEN 0
                ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM ab
"""

_NB = """
lab AS (SELECT d.speech_id, l.label, d.speech_id % 4 = 0 AS is_test
        FROM docs d JOIN labels l USING (political_party)),
wl AS (SELECT w.speech_id, w.term_id, w.weight, lab.label, lab.is_test
       FROM w JOIN lab USING (speech_id)),
nv AS (SELECT count(*) AS v FROM vocab),
classes AS (SELECT label FROM labels),
ntrain AS (SELECT count(*) AS n FROM lab WHERE NOT is_test),
nc AS (SELECT label, count(*) AS n_c FROM lab WHERE NOT is_test GROUP BY label),
sct AS (SELECT label, term_id, sum(weight) AS s FROM wl WHERE NOT is_test GROUP BY ALL),
tc AS (SELECT label, sum(s) AS t FROM sct GROUP BY label),
cls AS (
  SELECT c.label,
         ln(coalesce(nc.n_c, 0) + 1.0) - ln((SELECT n FROM ntrain) + (SELECT count(*) FROM classes)) AS prior,
         ln(coalesce(tc.t, 0) + (SELECT v FROM nv)) AS log_norm
  FROM classes c LEFT JOIN nc USING (label) LEFT JOIN tc USING (label)),
xs AS (SELECT speech_id, sum(weight) AS x_total FROM wl WHERE is_test GROUP BY speech_id),
ms AS (SELECT wl.speech_id, s.label AS cls, sum(wl.weight * ln(s.s + 1)) AS xls
       FROM wl JOIN sct s USING (term_id) WHERE wl.is_test GROUP BY ALL),
scores AS (
  SELECT t.speech_id, t.label, c.label AS cls,
         c.prior + coalesce(ms.xls, 0) - coalesce(xs.x_total, 0) * c.log_norm AS score
  FROM lab t CROSS JOIN cls c
  LEFT JOIN xs ON xs.speech_id = t.speech_id
  LEFT JOIN ms ON ms.speech_id = t.speech_id AND ms.cls = c.label
  WHERE t.is_test),
pred AS (
  SELECT speech_id, label, cls AS prediction FROM scores
  QUALIFY row_number() OVER (PARTITION BY speech_id ORDER BY score DESC, cls) = 1)
"""

NAIVE_BAYES_SCORES_SQL = _with_clean(_PARTY, _LABELS_CTE, doc_tfidf_cte((), 0.5, 5000), _NB) + \
    "SELECT speech_id, label, prediction FROM pred"

METRICS_TAIL = """,
conf AS (SELECT label, prediction, count(*) AS n FROM pred GROUP BY ALL),
act AS (SELECT label, sum(n) AS actual, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
        FROM conf GROUP BY label),
prd AS (SELECT prediction AS label, sum(n) AS predicted FROM conf GROUP BY prediction),
f AS (SELECT a.*, coalesce(p.predicted, 0) AS predicted,
             CASE WHEN coalesce(p.predicted, 0) = 0 OR a.tp = 0 THEN 0.0
                  ELSE 2.0 * a.tp / (a.actual + p.predicted) END AS f1
      FROM act a LEFT JOIN prd p USING (label))
SELECT sum(actual)::BIGINT AS test_rows, sum(tp) / sum(actual) AS accuracy,
       sum(f1 * actual) / sum(actual) AS weighted_f1
FROM f
"""

NAIVE_BAYES_METRICS_SQL = _with_clean(_PARTY, _LABELS_CTE, doc_tfidf_cte((), 0.5, 5000), _NB) + \
    METRICS_TAIL

INGEST_SPEECHES_SQL = """
SELECT * FROM (SELECT DISTINCT ON (speech_id) * FROM speeches)
WHERE cleaned_speech IS NOT NULL AND len(list_filter(cleaned_speech, lambda x: x IS NOT NULL)) > 0
"""

KEYWORD_EXPORT_SQL = "SELECT shard, member_name, political_party, array_to_string(keywords, ',') AS keywords FROM (" + \
    keywords_sql(["member_name", "political_party"], ["shard"]) + ")"

GROUP_TERM_COUNTS_SQL = "WITH " + CLEAN_CTE + """
SELECT member_name, political_party, u.t AS term, count(*) AS tf
FROM docs, unnest(tokens) AS u(t)
GROUP BY ALL
"""

PARTY_SWITCHES_SQL = """
WITH per AS (
  SELECT member_name, political_party, count(*) AS speeches,
         min(sitting_date) AS first_sitting, max(sitting_date) AS last_sitting
  FROM (SELECT DISTINCT ON (speech_id) * FROM speeches)
  WHERE member_name IS NOT NULL
    AND political_party IN (SELECT party_name FROM parties)
  GROUP BY member_name, political_party)
SELECT * FROM per
WHERE member_name IN (SELECT member_name FROM per GROUP BY member_name HAVING count(*) > 1)
"""
