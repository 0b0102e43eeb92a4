"""featuremill: a Spark-native feature store for banking activity.

It turns raw transaction, account, customer and risk tables into dated
feature tables, backfills their history, joins them point-in-time onto
training spines, keeps latest-value snapshots for bulk lookups and reports
on the quality and freshness of what it stored.  Every job is an ordinary
Spark DataFrame plan; nothing is computed on the driver.
"""

__version__ = "0.1.0"
