"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* Null text is treated as an empty string, and null IDs are passed through like any other ID.
* Text is never truncated, regardless of length.
* Every input row produces its own result, including duplicate IDs and duplicate rows.
* Extra columns never collide with an operator's columns. Reports drop them; filters return them unchanged.
* An empty corpus produces an empty result with the usual schema.

Operators scan a corpus more than once, and retried tasks must read rows in the same order. Pass a stored table, or one
materialized by ``corpus.store``, rather than the direct result of a join or an aggregation.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
