"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables described by ``inputs.Inputs``. Queries that write tables use
a new warehouse in the cluster's shared directory and return the written data. To use a
persistent warehouse, call the underlying job directly.

Queries that can be expressed in SQL have a ``.sql`` file of the same name in their package; see
``definitions``.
"""
