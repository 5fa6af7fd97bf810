"""stratiform: incremental ETL and analytics on Spark DataFrames.

Loads new rows from databases and landed files into bronze tables by a stored
key mark, refines them into silver and gold tables with joins, merges and
aggregates, keeps every table version readable, audits duplicates and source
constraints, and answers ranking and latest-record questions.  Everything is
expressed with the DataFrame, SQL and Structured Streaming APIs so Catalyst
plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
