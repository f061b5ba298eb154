"""Batch jobs.

Every module has two layers: DataFrame transformations, which contain the business logic, and
jobs taking ``(spark, source, ...)``, which read the input tables and write the result table, if
the job has one. Each ``*_sql`` module provides equivalent DuckDB reference queries for the tests.
"""
