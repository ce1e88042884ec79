"""Text corpus preparation for LLM training: archiving, filtering, deduplication and packing.

Operators take a DataFrame with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- A document is identified by (`doc_id`, `text`). Rows with the same pair count as one document and
  all get the same result. A null `doc_id` is a valid id, but sorts last when breaking ties.
- An operator that passes input columns through overwrites any named like one of its output columns.
  Columns not mentioned in its docstring do not affect the result, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
