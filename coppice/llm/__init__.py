"""Text corpus preprocessing for language model training.

Cleaning: ``toxicity``, ``pii``, ``url_filter``, ``decontamination``.
Deduplication: ``exact_dedup``, ``near_dedup``, ``line_dedup``.
Tokenization and packing: ``token_counts``, ``packing``, ``sequences``, ``token_records``.

``queries`` applies each operator to a directory of tables, and ``documents`` defines the document
schema they share.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
