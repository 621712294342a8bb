"""DataFrame -> DataFrame operators.  Column names are parameters.

* ``cleaning``    -- de-duplication, stop list, the cleaned corpus.
* ``features``    -- long-form term counts, vocabulary, IDF, TF-IDF per scope.
* ``keywords``    -- group documents' threshold keywords and top terms.
* ``vectors``     -- MLlib vectors from token arrays and a vocabulary.
* ``topics``      -- truncated SVD per scope, topic terms, document coordinates.
* ``classify``    -- closed-form Naive Bayes, linear SVMs, accuracy and F1.
* ``cluster``     -- cluster profiles, centroids, silhouette.
* ``sampling``    -- reproducible samples, per-scope fractions, splits.
* ``profile``     -- audits, corpus and group profiles, label index.
* ``sketches``    -- HyperLogLog, quantiles, Misra-Gries heavy hitters.
* ``ingest``      -- validation, quarantine and merge-by-id of deliveries.
* ``joins``       -- null-safe key joins.
* ``materialize`` -- staging shared inputs (checkpoints, bucketed tables).
"""
