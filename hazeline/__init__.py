"""Hourly air-quality ingest, features, forecasting and diagnostics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the numeric kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
