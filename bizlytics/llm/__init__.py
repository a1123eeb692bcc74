"""Operators that turn raw web text into training data for language models.

Each module holds one operator that works on any DataFrame with a text (or
vector, or HTML) column; ``jobs`` applies them to the tables of a data folder.

Functions that run inside tasks are pickled with their source, so executors
need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
