"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text`` columns. Unless stated
otherwise, words are delimited by ASCII whitespace and null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
