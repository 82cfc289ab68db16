"""A monthly foreign-trade data lake on Spark.

Port reports, customs records, exchange rates and crop surveys are ingested (bronze), validated against
data quality gates (silver) and joined into fact tables (gold) that feed dashboard measures, audits and models.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
