"""Text preprocessing for LLM training: deduplication, filtering, mixing and tokenization."""

from pyspark import cloudpickle

import quayside

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(quayside)
