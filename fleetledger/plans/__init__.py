"""Batch jobs.

A job is a function ``job(spark, sources, ...)`` that returns a DataFrame. ``sources`` is a folder of tables or a
mapping of table names to locations or DataFrames. Jobs that persist data take an ``output`` folder, which defaults to
a new folder under ``spark.checkpoint.dir``. Each job's result is specified by the ``.sql`` file of the same name.
"""
