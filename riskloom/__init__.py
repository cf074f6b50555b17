"""Investment analytics on Spark: price features, risk labels, random forests, portfolios and model explanations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
