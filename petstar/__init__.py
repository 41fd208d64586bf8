"""Pet-shop sales analytics on Spark: landing, typing, a hash-keyed star schema, marts and reports.

Functions of this package that run inside Python workers (Arrow batch
parsers, grouped-map steps) are shipped with the task by value, so executors
need no copy of the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
