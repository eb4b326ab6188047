"""Text preprocessing for LLM training: extraction, scoring, filtering, deduplication and packing.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows and rows with a null or duplicate ID are processed like any other row.
- Functions named `with_...` preserve all input rows and columns. An input column with the same
  name as an output column is overwritten; no other name collisions are possible.
- Empty input produces an empty result, and each model documents its output when it has no
  training data.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
