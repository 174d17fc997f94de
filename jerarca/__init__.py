"""Catalog hierarchy migration and change tracking on Apache Spark.

The library turns a flat item catalog into keyed group, class and family
dimensions, classifies items and assets, checks integrity, prepares search
postings and load files, and derives audit logs, cascading deactivations and
versioned history from change feeds, in batch or with Structured Streaming.

Operators are pure functions from DataFrames to DataFrames; the jobs in
``jerarca.plans`` read the tables from a folder, run the operators and write
their results.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
