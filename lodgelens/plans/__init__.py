"""Batch jobs and named queries, with one package per domain.

In each package, ``job`` contains the entry points that take input and output paths, and ``queries`` contains
functions that take ``(spark, data_dir)`` and query a directory of standard tables. Each ``.sql`` file
defines the expected result of the query with the same name, and the tests check that the two match.
"""
