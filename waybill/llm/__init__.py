"""Operators that turn raw documents into training data for language models.

A document is a row with a long ``doc_id`` and a string ``text``. Columns added by an operator
overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
