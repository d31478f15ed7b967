"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors
do not need it installed. That code must not depend on library modules outside this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
