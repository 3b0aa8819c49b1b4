"""Batch jobs. Each takes a SparkSession and the input table directory and returns its main result.

Jobs that publish tables also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
