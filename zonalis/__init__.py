"""Compute latitude-band and global means of trace gases from a station network with Spark."""

import sys

from pyspark import cloudpickle

from zonalis.settings import Settings
from zonalis.sources.network import Network, StationRules

__all__ = ["Network", "Settings", "StationRules"]

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
