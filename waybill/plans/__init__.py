"""Predefined queries, each taking a Spark session and a directory of input tables.

A query that streams or writes takes ``output``, the directory for its tables and checkpoints, and
returns the results read back from there. A stream resumes when given the same ``output`` again.
Without one, it uses a new directory under ``spark.checkpoint.dir``. A stream processes the available
input and stops; given ``every``, it keeps running with one micro-batch per trigger interval.

Where plain SQL can express its result, a query ``name`` has a reference query ``NAME_SQL``. That SQL
targets DuckDB and is written for clarity, and the tests compare the two.
"""
