"""tessera: composable PySpark jobs for web-log, text, graph, ML and streaming analytics.

Every operator takes and returns Spark DataFrames and is expressed with the
DataFrame/SQL API so that Catalyst can prune columns, push filters into scans
and plan partial aggregation.  Python code runs inside tasks only where Spark
has no built-in expression for the semantics (user callbacks, a streaming
source and keyed state).

Functions of this package that run inside tasks are shipped to the executors
by value, so the executors need PySpark, pandas and pyarrow but not tessera
itself.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
