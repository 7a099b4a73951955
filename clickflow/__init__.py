"""clickflow: web-traffic analytics on Apache Spark.

Raw tracker beacons and log-topic messages become typed hits, sessions and the
five daily traffic metrics (page views, visitors, sessions, new addresses, new
visitors), in batch and with Structured Streaming.  Around that pipeline sit the
table jobs a traffic team needs: hit-history reads, keyed upserts, incremental
report totals, dashboard series and reads over a versioned cell store.

Every job is a DataFrame -> DataFrame function that Catalyst plans; nothing runs
row by row on the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
