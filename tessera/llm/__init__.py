"""Operators that prepare text for language-model training.

Each module holds one operator; :mod:`tessera.llm.jobs` applies them to a data
folder.  Operators take DataFrames with the columns they name, ignore other
columns and return only the columns they document, so extra columns never
clash with theirs.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
