"""Predefined pipelines. Each plan takes ``(spark, data_dir)`` and returns a DataFrame.

A plan reads the Parquet tables declared in ``sources.tables`` and never writes to the data
folder. Plans for jobs that consume raw files, a store or a stream first stage the tables in a
new folder in the shared scratch space, and then run the job there end to end.
"""
