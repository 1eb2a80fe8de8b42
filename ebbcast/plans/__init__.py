"""Predefined batch jobs.

Each job takes a Spark session and the input table directory, and returns its main result. Jobs that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide equivalent reference queries in plain DuckDB SQL, and the tests compare the two.
"""
