"""tablecare: profile, clean, validate and publish raw tables with Spark.

Operators are plain functions over DataFrames built from Spark's built-in functions:
``tablecare.operators`` (cleaning, categories, quality rules, outliers,
deduplication, enrichment, profiling, batch manifests), ``tablecare.plans`` (the
profiling-driven cleaning workflow and ready-made jobs), ``tablecare.sources``
(verified Parquet writes) and ``tablecare.streaming`` (incremental versions).
Importing the package starts no Spark work.
"""

__version__ = "0.1.0"
