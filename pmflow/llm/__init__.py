"""Preparing a text corpus for language-model training, as Spark jobs over ``documents``.

Functions of this package that run in Spark's Python workers are sent there by
value, so a cluster needs no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
