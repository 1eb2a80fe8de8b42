"""Recurrent forecasting model: Spark jobs for training and scoring, and a versioned model store."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and PyArrow installed but not Ebbcast itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
