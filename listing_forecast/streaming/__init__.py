"""Streaming versions of history ingest, the market summary and snapshot scoring."""

from listing_forecast.streaming.files import (
    LINES_SCHEMA, ingest_stream, market_summary_stream, read_line_stream, score_snapshot_stream,
    summarize,
)

__all__ = [
    "LINES_SCHEMA", "ingest_stream", "market_summary_stream", "read_line_stream",
    "score_snapshot_stream", "summarize",
]
