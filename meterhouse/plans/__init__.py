"""Batch jobs, grouped by domain.

A job is a function of `(spark, source)`, where `source` is a warehouse or a directory of staged
Parquet tables. Jobs that write output also take a target `warehouse`. The logic is implemented
as plain DataFrame transformations in the same module, and a `.sql` file named after the job
provides a reference implementation for the tests.
"""
