"""Spark ingestion, transformation and monitoring jobs for a city's public-health data lake."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
