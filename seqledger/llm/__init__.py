"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. See ``seqledger.llm.corpus`` for how missing
and duplicate IDs are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
