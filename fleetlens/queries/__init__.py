"""Predefined queries: functions of ``(spark, data_dir)`` that run a plan or job on a source data directory.

Parameters are fixed for the season from December 2015 to March 2016. Queries that run a job create a new
warehouse for it in the shared directory. Most queries have an equivalent DuckDB SQL statement, which the
tests use as a reference.
"""
