"""Retail demand warehouse and forecasting jobs for Apache Spark."""

import sys

from pyspark import cloudpickle

from shelfcast.sources.warehouse import Warehouse

__all__ = ["Warehouse"]

# Pickle the few functions that run inside tasks by value, so executors do not need the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
