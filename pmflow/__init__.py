"""pmflow: air-quality sensor analytics on Apache Spark.

Readings arrive as JSON messages (live polls and year-long backfills), land in a
bronze layer, are cleaned and deduplicated into silver, averaged into
15-minute gold windows, and feed a keyed serving table, daily and exceedance
views, and the dashboard's CSV exports and figures. Every step is a DataFrame
function; the jobs in :mod:`pmflow.plans` wire them to storage.
"""

__version__ = "0.1.0"
