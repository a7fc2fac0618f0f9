"""Training-data operators for language models: filtering, deduplicating, formatting, packing.

Each module holds one operator that takes and returns DataFrames;
``jobs`` applies them to the tables of a data folder.

Functions that run in Python workers travel there by value, so the workers
need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
