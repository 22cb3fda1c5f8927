"""Product-review analytics on Spark, from raw data ingestion to dissatisfaction dashboards."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so that executor-side Python helpers are serialised with their tasks
# and the package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
