"""streamtally: click-stream and text-stream analytics on Spark.

The library cleans web access logs, counts course clicks per day and per
referring site, counts words per micro-batch and cumulatively, filters
streams against a blocklist, and keeps replay-safe counter tables.  Every
transformation is a DataFrame -> DataFrame (or Column -> Column) function
that serves batch and Structured Streaming input alike; sources and sinks
stay at the edges.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
