"""alphaloom: equity factor research on Spark.

Composable ``DataFrame -> DataFrame`` operators that clean and align monthly stock
panels, rank factors, fit penalised return models with time-ordered cross-validation,
score filing text for tone, form long/short portfolios, replay a signal rule per
ticker and compute performance and risk tables.  Every operator is a lazy Spark
plan; only model-sized statistics ever reach the driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (grouped-map and batch operators) are
# pickled by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
