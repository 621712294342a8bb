"""Each job against its reference SQL, run by DuckDB on the same tables."""

import pytest

from agora.plans import jobs, sql
from tests.oracle import assert_same, duck

SQL_JOBS = [
    "stop_list", "normalized_tokens", "short_token_filter", "stopword_removal",
    "clean_tokens", "token_rows", "null_audit", "complete_speeches",
    "speaker_pattern_filter", "unknown_party_labels", "label_index",
    "corpus_profile", "group_sizes", "speech_sample", "sampled_corpus",
    "train_test_split", "vocabulary", "shard_vocabulary", "term_counts",
    "idf_weights", "tfidf_weights", "shard_tfidf", "corpus_keywords",
    "shard_keywords", "party_keywords", "period_keywords", "group_top_terms",
    "group_term_weights",
    "party_features",
    "cluster_features",
    "cluster_member_counts",
    "cluster_party_counts",
    "cluster_summary",
    "cluster_party_window",
    "cluster_centroids",
    "cluster_silhouette",
    "naive_bayes_scores",
    "naive_bayes_metrics",
    "keyword_export",
    "ingest_speeches",
    "group_term_counts",
    "party_switches",
]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    assert_same(got, duck(sf001, getattr(sql, name.upper() + "_SQL")))


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).collect()
    assert_same(got, duck(odd_dir, getattr(sql, name.upper() + "_SQL")))
