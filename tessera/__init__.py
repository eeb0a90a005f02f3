"""tessera: keyed GPS telemetry on Spark.

Cleans raw device logs into key-sorted day files, keeps them in sparse,
versioned cell tables (one table per day) with scans, puts, deletes and bulk
loads, enriches fixes from the bus dimension, and maintains a GPS search index
both in batch and from a change stream.  Everything is expressed with
DataFrames, Spark SQL and Structured Streaming over Parquet.
"""

__version__ = "0.1.0"
