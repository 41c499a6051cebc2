"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
:mod:`evenkeel.llm.queries` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
