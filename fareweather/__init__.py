"""Taxi trip and weather analytics on Apache Spark.

Subpackages, in dependency order:

``functions``  scalar SQL expressions: rounding, durations, labels
``sources``    readers with explicit schemas, and the Parquet warehouse
``operators``  DataFrame transformations
``models``     fitted models: forecasts, tariffs, segments, anomaly scores
``jobs``       idempotent batch jobs that modify stored data
``streaming``  incremental updates to the same tables as files arrive
``plans``      predefined queries over a directory of input tables
"""

__version__ = "0.1.0"
