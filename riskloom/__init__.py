"""riskloom: transaction-risk and labelled-data jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``sources``   – reading landed tables, change-event messages and incremental ingest.
* ``functions`` – reusable ``Column`` expressions (calendar, address, risk-list flags, hashing).
* ``operators`` – DataFrame-in / DataFrame-out jobs (layers, features, quality, scoring, drift,
  lineage, images, logged responses).
* ``streaming`` – Structured Streaming versions of the event jobs, sharing the same expressions.
* ``plans``     – end-to-end jobs that take a table folder and return a result DataFrame.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs, mapInPandas) travel with
# the task by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
