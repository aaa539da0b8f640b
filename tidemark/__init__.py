"""tidemark: change-data-capture on Spark.

Turns a log of create, update and delete events for a keyed entity into a
current, enriched table.  The building blocks are plain DataFrame
transformations (decode, route, normalize, keep-latest, enrich, merge) that
serve batch backfills and Structured Streaming jobs alike.
"""

__version__ = "0.1.0"
