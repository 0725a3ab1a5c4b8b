"""roadflow: road-sensor analytics on Spark.

Camera readings (vehicle counts, speeds, congestion) are read from tables,
JSON-lines files or streams, aggregated per zone in event-time windows,
flagged when congested, reported on, and published to tables, CSV folders
and JDBC databases.  Every job is a plain DataFrame plan, so Catalyst and
adaptive execution choose the physical strategy.

Layout:

* ``functions``  column expressions (event-time parsing, status rules,
  exact decimal means, window bucketing).
* ``sources``    readers for the raw reading table, delivered JSON lines,
  camera metadata and catalog registration.
* ``operators``  DataFrame -> DataFrame building blocks (KPIs, reports,
  statistics, camera health, data quality, sequences, forecasting).
* ``sinks``      table replacement, CSV exports, JDBC publishing, keyed
  JSON encoding.
* ``plans``      runnable jobs over a folder of tables.
* ``streaming``  Structured Streaming jobs over delivered lines.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (pandas UDFs, grouped and partition
# maps) is shipped by value, so executors need no installed copy of this
# package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
