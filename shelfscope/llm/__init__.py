"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with the columns ``doc_id`` and ``text``. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
