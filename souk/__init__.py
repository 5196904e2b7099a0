"""souk: marketplace data jobs on Spark.

Ingest of a multiplexed record stream into typed entity tables, change-data-capture
replication into keyed replicas, daily loyalty points, column checks and trailing-window
sales metrics, all written as DataFrame jobs that run the same on a laptop and a cluster.
"""

__version__ = "0.1.0"
