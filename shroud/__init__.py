"""shroud: data-leak-prevention analytics on Spark.

Operators mask personal data and secrets in text tables, label texts by
sensitivity from model replies (validating each reply and failing closed),
score the labels against gold sets, report failed ad events, rank rated
series from captured API pages and count neighbouring mines on grids.
Every operator is a DataFrame -> DataFrame function; ``shroud.plans`` binds
them to tables stored as Parquet under one folder.
"""

import sys

try:
    from pyspark import cloudpickle

    # Ship this package's Python helpers (Arrow UDFs, per-partition clients)
    # to executors by value, so workers need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except ImportError:
    pass

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
