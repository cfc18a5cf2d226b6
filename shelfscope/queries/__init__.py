"""Predefined queries over a library folder.

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries that run a job write its
output to the application's scratch folder and return the stored result. The ``*_sql`` modules
provide reference implementations in DuckDB SQL, which the tests compare against the Spark results.
"""
