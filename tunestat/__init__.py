"""tunestat: listening analytics on Spark.

Cleans a track catalog, a user table and a play history, joins them into an
enriched play fact table, computes daily-by-genre and hourly KPI tables, and
loads them into warehouse tables by replacing whole dates. A feed of plays that
arrive later is folded in with Structured Streaming. Around that core sit data
quality reports, listener and genre analytics, approximate aggregates, graph
scores and two models, all written with the DataFrame API.
"""

__version__ = "0.1.0"
