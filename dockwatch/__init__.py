"""Bike-share availability warehouse on Spark.

Raw station feeds and the commune register are landed as JSON documents,
normalised into one schema, kept as daily histories through incremental
upserts, published as a star schema guarded by data-quality checks, and
summarised in analytics views (free docks, available bikes, capacity and
station locations).
"""

__all__ = ["schemas"]
