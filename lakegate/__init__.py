"""lakegate: a Spark-native incident-report lake.

Raw semicolon CSV deliveries (bronze) are validated against declarative rule
suites in one scan, cleaned into a Parquet silver table and summarised into gold
tables.  Every step is a DataFrame-to-DataFrame function built from Spark
built-ins, so the same code runs on a laptop or a large cluster.

Subpackages:

* ``functions``  column expressions: space trimming, missing-value tokens,
  numeric text, date text, mis-decoded text.
* ``sources``    reading landed CSV folders and reading/writing Parquet tables.
* ``operators``  reusable table operators: cleaning, summaries, quality rules,
  profiling, versioning, geography and time series.
* ``plans``      the incident lake's jobs, composed from the operators.
* ``streaming``  Structured Streaming versions of the bronze-to-silver jobs.
"""

__version__ = "0.1.0"
