"""txnlake: transaction and fraud analytics on Spark.

Change-data-capture feeds become raw (bronze), cleaned (silver) and aggregated
(gold) tables; staging views, marts, dashboard metrics, alerts and data-quality
checks run as plain ``DataFrame -> DataFrame`` functions that serve both batch
jobs and Structured Streaming.
"""

__version__ = "0.1.0"
