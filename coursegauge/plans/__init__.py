"""Batch jobs.

Every job is a function ``job(spark, source, ...)`` that reads named tables from the ``source``
directory and returns a DataFrame. Jobs that write datasets also take an ``output`` directory,
which defaults to a new directory under the cluster's checkpoint directory.

The ``*_sql`` modules contain DuckDB SQL reference implementations that the tests compare the jobs against.
"""
