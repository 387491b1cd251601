"""Built-in queries that take ``(spark, data_dir)`` and read the standard tables from ``data_dir``.

A query that runs a job or a stream writes to a new directory under ``spark.checkpoint.dir``; call
the job directly to set the output path. The companion ``*_sql`` modules provide independent
reference implementations in DuckDB SQL, which the tests compare with the Spark results.
"""
