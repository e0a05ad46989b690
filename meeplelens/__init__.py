"""Spark analytics for ranked, tagged game catalogs.

The package turns landed catalog pages and a per-game record feed into the
tables and reports a catalog team uses: the game-mechanic table, ranking and
rating reports, crawl health, price and rating histories, mechanic
co-occurrence analytics, and streaming versions of the ingest.  Every function
builds a lazy DataFrame plan; callers own the SparkSession.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
