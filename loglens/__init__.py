"""loglens: web-log, text, graph, keyed-table and stream analytics on Spark.

Every job is a function from DataFrames to DataFrames built on Spark SQL
expressions, so Catalyst plans, prunes and pushes down the work.  The
``plans`` package wires jobs to the raw line tables by name.
"""

__version__ = "0.1.0"
