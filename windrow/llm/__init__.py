"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

Every operator takes and returns a DataFrame; ``jobs`` applies them to the corpus tables. Null text is treated as an
empty string, empty input produces empty output, and output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
