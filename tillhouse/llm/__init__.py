"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with at least ``doc_id`` and ``text``. Annotation
operators return one row per input row and ignore all other columns. Filtering operators return
the input columns unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side array code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
