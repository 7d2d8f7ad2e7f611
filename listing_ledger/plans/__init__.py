"""Predefined jobs that run on a directory of crawl tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs and returns a DataFrame. Jobs that write
tables also take an ``output_dir``, which defaults to a temporary directory under ``spark.checkpoint.dir``
that exists for the lifetime of the application.
"""
