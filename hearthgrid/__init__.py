"""Listing and location analytics on Apache Spark.

Cleans daily sale and rental listing feeds, enriches each listing with commute bands, flood zones and nearby
grocery stores, and runs household searches and market analyses on the result.
"""

import sys

from pyspark import cloudpickle

# Pickle by value the few Python helpers that run inside tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
