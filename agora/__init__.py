"""Spark-native analytics over a corpus of parliamentary speeches.

The package turns pre-tokenised speeches into cleaned token arrays, long
``(document, term, count)`` tables, vocabularies and TF-IDF weights, and
builds on those the four analyses of the project: latent topics (truncated
SVD), per-group keywords, party classification and speech clustering.

Layout:

* ``agora.sources``   -- declared schemas, readers and writers.
* ``agora.functions`` -- Column expressions (token normalisation, hashing).
* ``agora.operators`` -- DataFrame -> DataFrame building blocks.
* ``agora.plans``     -- end-to-end jobs over a folder of tables.
* ``agora.streaming`` -- Structured Streaming versions of the ingest jobs.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs,
# ``mapInPandas``, stateful stream functions) are shipped with the task by
# value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
