"""keyflow: keyed, order-sensitive event analytics on Spark DataFrames and streams.

The library is a set of plain functions from DataFrame to DataFrame (``operators``),
typed readers for the stored inputs (``sources``), column expressions (``functions``),
runnable jobs over the stored tables (``plans``) and Structured Streaming drivers
(``streaming``).
"""

__version__ = "0.1.0"
