"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in Routeloom depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its task code ships with each job and executors need only third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
