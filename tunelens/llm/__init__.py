"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames of documents (``doc_id``, ``text``
and whatever other columns the caller has) and states in its docstring what it
does with nulls, empty texts, ties and empty tables.  ``jobs`` holds one thin
job of ``(spark, tables_dir)`` per operator.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
