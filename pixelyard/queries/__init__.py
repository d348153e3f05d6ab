"""Predefined queries, each taking a SparkSession and a directory of Parquet tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Each module has a companion
``<module>_sql`` with reference DuckDB SQL, which the tests use to verify the query results.
"""
