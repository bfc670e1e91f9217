"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators read the `doc_id` (integer) and `text` columns and ignore all others,
regardless of name. Null text is treated as an empty string. IDs may be null or duplicated. Each input row
produces one output row, so an empty input gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
