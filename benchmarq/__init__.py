"""benchmarq: monthly performance monitoring of a retail water market on Spark.

The library turns raw monthly task counts, rectification plans, analyst reviews,
vacancy and meter-read snapshots and submitted CSV files into benchmarked panels,
trackers, status tables, league tables and report datasets. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst
plans the work and the same code runs on a laptop or a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
