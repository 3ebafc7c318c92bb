"""Preparation of text corpora for language-model training.

Operators on tables of documents and web pages: quality rules, exact and near
deduplication, secret and personal-data scans, toxicity scores, sequence
packing, HTML extraction, web archives, byte-pair encoding, whitening of embeddings
and repair of conversations. Nothing outside
this package imports it. Each operator takes DataFrames and column names;
``gavel.llm.jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
