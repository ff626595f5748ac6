"""Jobs and reports over the users and their action log.

``run_*`` functions are jobs: they take ``Inputs`` and an output location, write their tables there and return the
main table. Functions that take ``(spark, folder)`` return one result for a directory of Parquet tables; those that
run a job give it a new scratch location. Each ``*_sql`` module provides DuckDB SQL reference queries that the tests
use to check the corresponding PySpark module.
"""
