"""Structured Streaming jobs fed by a folder where fetch chunks keep arriving."""

from dockwatch.streaming.availability import start_current_availability, update_current_availability

__all__ = [ "start_current_availability",
           "update_current_availability"]
