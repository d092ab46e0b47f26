"""Spark jobs: functions that take ``(spark, data_dir)``, read input tables and return a DataFrame.

Jobs are configured through keyword arguments. Jobs that write output accept ``out_dir``, which
defaults to the application's directory under ``spark.checkpoint.dir``.
"""
