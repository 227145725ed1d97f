"""Score and rank suburbs from sales, census, crime and boundary data with Spark."""

import sys

from pyspark import cloudpickle

from areascore.config import Anchor, Box, Buyer, Settings, Weights

__all__ = ["Anchor", "Box", "Buyer", "Settings", "Weights"]

# Pickle the few Python helpers that run inside tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
