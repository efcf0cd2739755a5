"""Prepare a text corpus for language model training: cleaning, deduplication, decontamination, mixing and sharding.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and return one row per input row.
Unless documented otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string. Text is never truncated, whatever its length.
* A null ``doc_id`` sorts last, so its document is never considered earlier than another.
* Rows with the same ``doc_id`` and text are treated as one document and get the same result. Rows with the same
  ``doc_id`` but different text are separate documents, and neither is considered earlier than the other.
* Extra columns pass through unchanged, unless a result column has the same name and overwrites them.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written to the shared checkpoint directory, so only unfinished tasks need to be rerun when an
executor is lost.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
