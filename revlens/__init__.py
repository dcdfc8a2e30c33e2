"""revlens: review and book-catalogue analytics on Apache Spark.

The library is a set of pure functions from DataFrames to lazy DataFrames.
``sources`` turns raw inputs (book CSV lines, JSON Lines feeds, Parquet
tables) into typed DataFrames, ``functions`` holds reusable column
expressions, ``operators`` holds the analytics, ``streaming`` holds the
Structured Streaming jobs and ``plans`` wires them into runnable jobs that
take a folder of tables.
"""

__version__ = "0.1.0"
