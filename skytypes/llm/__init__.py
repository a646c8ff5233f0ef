"""Operators that turn a raw text corpus into training data for language models.

Each module provides one DataFrame operator; :mod:`skytypes.llm.jobs` applies them to tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
