"""Spark jobs, organised into one package per domain.

A job is a function ``job(spark, data_dir, ...)`` that returns its result as a DataFrame. Jobs that
also publish output take ``output_dir``; if it is omitted, they do a trial run into a new directory
in the shared workspace. Each package's ``sql`` module provides DuckDB SQL reference implementations,
which the tests compare with the Spark results.
"""
