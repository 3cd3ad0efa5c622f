"""Operators that prepare a text corpus for training a language model.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column; mixing also requires
``source``. Unless an operator documents otherwise:

* null text is treated as empty, and long text is never truncated;
* ids may be null or duplicated, and null ids sort last;
* extra columns may have any name and type, and are overwritten only by a same-named output column;
* empty input produces an empty result with the usual schema.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
