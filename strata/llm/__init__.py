"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and sharding.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented
otherwise, null text is treated as empty, ``doc_id`` may be null or non-unique, duplicate rows count as
separate documents, and empty input produces empty output. Other columns may have any name;
an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
