"""Retail invoice analytics on Spark.

The package turns landed invoice lines and stored marketplace pages into
published tables: cleaned lines, sales reports, customer profiles and
segments, market-basket rules, daily demand features and forecasts, and
product records.  Every operator is a function from DataFrames to a
DataFrame, or a ``pyspark.ml`` stage, so jobs compose with
``DataFrame.transform`` and run unchanged from a laptop to a cluster.

Layout:

* ``sources``   -- table readers, CSV/JDBC connectors and sinks
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- the DataFrame operators, grouped by subject
* ``plans``     -- end-to-end jobs that take a table folder and return a result
* ``streaming`` -- Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so that Python workers on
    executors can run its UDF code without having the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
