"""Continuous loads of arriving order lines with Structured Streaming."""
from starweave.streaming.flags import start_flags_stream
from starweave.streaming.orders import start_orders_stream

__all__ = ["start_flags_stream", "start_orders_stream"]
