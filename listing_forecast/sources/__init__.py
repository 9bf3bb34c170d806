"""Readers for the listing feeds and the active inventory."""

from listing_forecast.sources.active import positional_columns, read_active, select_positions
from listing_forecast.sources.layouts import ACTIVE, HISTORY, SNAPSHOT, Layout
from listing_forecast.sources.lines import (
    drop_header, header_flag, header_of, parse_lines, read_line_files, read_lines, short_lines,
    split_lines, with_field_count,
)
from listing_forecast.sources.tables import table_path

__all__ = [
    "positional_columns", "read_active", "select_positions", "ACTIVE", "HISTORY", "SNAPSHOT",
    "Layout", "drop_header", "header_flag", "header_of", "parse_lines", "read_line_files",
    "read_lines", "short_lines", "split_lines", "with_field_count", "table_path",
]
