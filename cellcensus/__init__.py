"""cellcensus: daily mobile-network inventory analytics on Apache Spark.

The library reads daily snapshots of radio cells and the sites that host them,
counts each site's cells per radio technology and frequency band, keeps those
results current incrementally (in batch or as files land), and reports on the
quality of the snapshots and of the archive that holds them.

Everything is expressed with Spark's DataFrame and Structured Streaming APIs so
that Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
