"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. In addition
to their own documented behavior, they all follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. Operators that return documents pass them through, except that
  output columns overwrite input columns of the same name.
- The input may be scanned multiple times, so it should come from a materialized table.
- Intermediate tables are written to the session's shared directory, so losing an executor only
  requires rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
