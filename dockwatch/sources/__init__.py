"""Input tables and the landing of raw feed fetches."""

from dockwatch.sources.inputs import FeedInputs, read_inputs
from dockwatch.sources.landing import (
    fetch_summary,
    land_commune_feed,
    land_latest_fetches,
    land_station_feeds,
    quarantine_chunks,
)

__all__ = [
    "FeedInputs",
    "fetch_summary",
    "land_commune_feed",
    "land_latest_fetches",
    "land_station_feeds",
    "quarantine_chunks",
    "read_inputs",
]
