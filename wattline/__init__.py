"""Spark jobs for hourly electricity prices: ingestion, cleaning, features, forecasts and alerts."""

import sys

from pyspark import cloudpickle

# Pickle per-series functions by value so that executors need NumPy and PyArrow but do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
