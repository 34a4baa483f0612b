"""Corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

All operators follow the same conventions:

- Null text is treated as an empty string, text is never truncated, and empty input produces empty output.
- Operators that annotate rows preserve all rows, including duplicates, and all columns. An input column
  is overwritten only if it has the same name as one of the operator's output columns.
- Results depend only on the input rows and parameters, not on row order or partitioning.
- Intermediate results are written to the session's shared directory so that jobs tolerate executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
