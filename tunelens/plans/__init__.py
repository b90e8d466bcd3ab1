"""Jobs: each reads a catalog folder's tables and declares one analysis plan.

A job takes ``(spark, tables_dir)`` plus options and returns a DataFrame.
Jobs that store results take an output folder, defaulting to the cluster's
shared folder (``spark.checkpoint.dir``).
"""
