"""Training-data preparation for language models: filters, deduplication, mixing and sharding.

Each module holds one operator with its own general interface; ``queries`` applies them to
the tables of a folder with production parameters. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
