"""pedalflow: bike-share analytics on Spark.

Loads a city's bike-hire feeds (nested station documents and monthly trip
files) into stored tables, incrementally and idempotently, and analyses the
stored rides as a directed station network. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
