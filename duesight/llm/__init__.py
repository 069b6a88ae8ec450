"""Operators that prepare a text corpus for training language models.

All operators follow these conventions; see each docstring for operator-specific behaviour.

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Empty input produces an empty result with the usual schema.
* Operators that return input rows pass the other columns through. An output column overwrites an input column of
  the same name, and temporary columns never collide with input columns.
* Results are deterministic and independent of row order and partitioning, so task retries are safe.
  Data that is read more than once is materialized in the cluster's shared directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
