"""Built-in queries and jobs.

Each takes a SparkSession and the directory of a site's tables, and returns a DataFrame. Those that also write tables
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
