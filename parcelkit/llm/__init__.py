"""Operators that prepare text corpora for language-model training: scoring, filtering, finding
copies, removing repeated text, sharding and packing.

Every operator takes a DataFrame of documents, names the columns it reads as parameters, and leaves
other columns alone, so extra columns never clash with its own.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the package need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
