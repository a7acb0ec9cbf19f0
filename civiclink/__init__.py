"""civiclink: extraction, profiling and record linkage of public legislative records on Spark.

The library turns fetched web pages and untidy delimited files into typed DataFrames, profiles
them, links votes and donations to roster members by name-matching rules, answers state lookups
in bulk and processes post streams with Structured Streaming. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans each job as a whole.
"""

__all__ = ["session"]
