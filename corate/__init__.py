"""corate: user-item rating analytics on Spark.

Rating messages are decoded into a rating log, resolved to the latest score
per user and item, and analysed as a bipartite rating graph: each user's
activity and the users who agree most closely with them on the items both
rated.  Every job is a DataFrame plan, so the work runs on the cluster.
"""

__version__ = "0.1.0"
