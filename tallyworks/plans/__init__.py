"""Runnable jobs.

Every job takes a SparkSession and a directory of input tables, and returns a DataFrame.
Jobs that write output also accept an ``output_dir``; if omitted, they use a new directory under
``spark.checkpoint.dir`` and log its path.
"""
