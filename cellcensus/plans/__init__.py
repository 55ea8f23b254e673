"""Runnable queries and jobs over the inventory tables.

Each query here is a function ``(spark, root)`` that reads the tables stored
under ``root`` (one ``NAME.parquet`` per table) and returns a DataFrame; jobs
that write also take or create their output folders.
"""
