"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package. See its ``README.md`` for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
