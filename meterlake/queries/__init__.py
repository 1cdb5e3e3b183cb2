"""Entry points for every job and report, each taking a Spark session and an input directory.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and return the output
read back from it, so they can run on any data without modifying a real lake. Each module has a
companion ``_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
