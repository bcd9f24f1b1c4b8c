"""Readers for stored tables, message topics, pages and API responses."""

from brickyard.sources.tables import read_table, stream_table
from brickyard.sources.topic import read_topic, read_topic_stream

__all__ = ["read_table", "stream_table", "read_topic", "read_topic_stream"]
