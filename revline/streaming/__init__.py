"""Structured Streaming jobs: the continuous order load and the live month aggregate."""

from revline.streaming.intake import stream_order_intake
from revline.streaming.live import live_month_revenue, month_revenue_stream

__all__ = ["stream_order_intake", "live_month_revenue", "month_revenue_stream"]
