"""Structured Streaming jobs that keep derived tables current."""

from bizlytics.streaming.order_tracking import read_order_table, start_order_stream
from bizlytics.streaming.visit_stream import read_visit_table, start_visit_stream

__all__ = ["read_order_table", "read_visit_table", "start_order_stream", "start_visit_stream"]
