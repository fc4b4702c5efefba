"""tillstar: retail invoice analytics on Spark.

Cleans landed till lines, builds a star-schema warehouse, and answers the
dashboard and mining questions (KPIs, rankings, k-means segments, linear and
nearest-neighbour regressions) as DataFrame jobs that scale out with the data.
"""

__all__ = ["session", "schemas"]
