"""Prepare a text corpus for language-model training: deduplication, filtering, search, tokenisation and packing.

Text operators take *documents*, a DataFrame with an integer ``doc_id`` and a string ``text``. Vector operators take
*embeddings*, with an integer ``vec_id`` and a numeric array ``embedding``. Rows with smaller ids are treated as earlier.

Nothing else in the library imports this package, and it is the only part that depends on the tokenizer libraries.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
