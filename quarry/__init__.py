"""quarry: data work from raw input to fitted model, written as Spark DataFrame jobs.

Sub-packages:

- ``sources``: readers and writers (delimited files, object stores, JDBC, message topics, HTTP).
- ``functions``: column expressions (log parsing, tags, dates, hashing, IP addresses, special functions).
- ``operators``: DataFrame -> DataFrame building blocks (relational, profiling, sampling, inference,
  lookups, HTML extraction, features, models).
- ``streaming``: Structured Streaming jobs and idempotent sinks.
- ``plans``: end-to-end jobs per domain, each taking a SparkSession and a folder of tables.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions into Spark tasks by value, so Python workers run
    them without the package being installed on executors (``--py-files`` also works)."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
