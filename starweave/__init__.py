"""starweave: build and maintain a star-schema sales warehouse on Spark DataFrames.

The library generates a calendar dimension, keeps type-2 slowly changing
dimensions with digest-based change detection, builds a junk dimension of
sales flags, resolves surrogate keys into a sales fact with exact decimal
measures, persists tables so that a failed write never hides the previous
version, and checks the loaded tables.  Every operator is a function from
DataFrames to DataFrames built on Spark's own expressions.
"""

__version__ = "0.1.0"
