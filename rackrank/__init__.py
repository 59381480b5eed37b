"""Retail feature preparation and recommendation jobs for Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used by Arrow tasks by value so executors don't need this package installed.
# Classes are serialized with all their methods, so those used in tasks must not launch Spark jobs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
