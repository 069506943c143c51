"""Spark jobs for geotagged photo histories and rated movie catalogues."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so its UDFs ship with each task and workers don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
