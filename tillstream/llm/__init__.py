"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library imports this package. Its operators take *documents*: any DataFrame with an integer
`doc_id` column and a string `text` column.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
