"""Structured Streaming jobs."""

from tidepool.streaming.current import readings_feed, start_current_readings_stream

__all__ = ["readings_feed", "start_current_readings_stream"]
