"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with the columns ``doc_id`` and ``text``. Extra columns may have
any name: operators that filter or edit documents pass them through, and the rest ignore them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
