"""The incident lake's jobs, composed from the operators.

Each public job takes a ``SparkSession`` and the folder holding the lake's input
tables (``extortion_reports``, ``report_files``, ``quality_rules`` as Parquet)
and returns a DataFrame.  Jobs that publish tables write them under the shared
folder named by ``spark.checkpoint.dir`` unless given explicit paths.
"""
