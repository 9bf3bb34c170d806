"""The listing tables of one data folder and the row sets the jobs derive from them.

``ListingTables`` reads ``history_lines``, ``snapshot_lines`` and ``active_listings`` lazily.
Only the two header strings are computed eagerly (one small aggregate each); everything else is
a DataFrame plan that Spark optimizes end to end, with filters and column pruning reaching the
Parquet scans.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.functions.dates import calendar_day, file_day
from listing_forecast.operators import cleaning
from listing_forecast.plans import presets
from listing_forecast.sources import (
    HISTORY, SNAPSHOT, header_of, parse_lines, positional_columns, read_active, read_lines,
    select_positions, short_lines, table_path,
)
from listing_forecast.sources.layouts import HISTORY_DATES


class ListingTables:
    """Lazy access to the listing tables stored as ``<name>.parquet`` in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    # History -----------------------------------------------------------------------------
    @cached_property
    def history_lines(self) -> DataFrame:
        return read_lines(self.spark, self.path("history_lines"))

    @cached_property
    def history_header(self) -> "str | None":
        return header_of(self.history_lines)

    def history_parsed(self, keep_value: bool = False) -> DataFrame:
        return parse_lines(self.history_lines, HISTORY, self.history_header, keep_value)

    def history_short(self) -> DataFrame:
        return short_lines(self.history_lines, HISTORY, self.history_header)

    def history_classified(self) -> DataFrame:
        return cleaning.classify_lines(self.history_lines, HISTORY, self.history_header)

    def history_clean(self) -> DataFrame:
        """Clean, typed history rows (days 1 to 180, accepted make)."""
        return cleaning.typed_clean(self.history_classified(), HISTORY)

    def history_clean_with_value(self) -> DataFrame:
        """Clean rows that also carry the raw line text."""
        clean = self.history_classified().where(F.col("rule").isNull())
        return clean.select(
            "file_name", "line_no", "value", *cleaning.TEXT_COLUMNS,
            *[cleaning.lenient_number(F.col(c)).alias(c) for c in cleaning.numeric_columns(HISTORY)],
        )

    def history_dates(self) -> DataFrame:
        """``vehicle_id, week, first_seen, sold_on`` of clean rows. The week is the date in the
        file name; dates that are no real day are null."""
        clean = cleaning.classify_lines(
            self.history_lines, HISTORY_DATES, self.history_header).where(F.col("rule").isNull())
        return clean.select(
            "vehicle_id", file_day(F.col("file_name")).alias("week"),
            calendar_day(F.col("first_seen")).alias("first_seen"),
            calendar_day(F.col("sold_on")).alias("sold_on"),
        )

    # Snapshot ----------------------------------------------------------------------------
    @cached_property
    def snapshot_lines(self) -> DataFrame:
        return read_lines(self.spark, self.path("snapshot_lines"))

    @cached_property
    def snapshot_header(self) -> "str | None":
        return header_of(self.snapshot_lines)

    def snapshot_parsed(self) -> DataFrame:
        return parse_lines(self.snapshot_lines, SNAPSHOT, self.snapshot_header)

    def snapshot_classified(self) -> DataFrame:
        return cleaning.classify_lines(self.snapshot_lines, SNAPSHOT, self.snapshot_header)

    def snapshot_clean(self) -> DataFrame:
        return cleaning.typed_clean(self.snapshot_classified(), SNAPSHOT)

    # Active inventory --------------------------------------------------------------------
    @cached_property
    def active_raw(self) -> DataFrame:
        return read_active(self.spark, self.path("active_listings"))

    def active_text(self) -> DataFrame:
        return select_positions(self.active_raw)

    def active_typed(self) -> DataFrame:
        return cleaning.active_typed(self.active_raw, positional_columns(self.active_raw))

    def active_clean(self, required=cleaning.REQUIRED_ACTIVE) -> DataFrame:
        return cleaning.clean_active(self.active_typed(), required)


# Row sets of the training presets over a data folder ------------------------------------------

def boosted_heldout_rows(tables: ListingTables) -> DataFrame:
    """Clean history, missing numbers set to 0, with the hash side of each vehicle."""
    return presets.heldout_rows(tables.history_clean())


def boosted_active_rows(tables: ListingTables) -> DataFrame:
    """Clean history with an accepted model year, missing mileage, price and photos set to 0."""
    return presets.active_boosted_rows(tables.history_clean())


def forest_rows(tables: ListingTables) -> DataFrame:
    """Clean history with an accepted model year and all four numeric features present."""
    return presets.forest_training_rows(tables.history_clean())


training_side = presets.training_side
held_out_side = presets.held_out_side

__all__ = [
    "ListingTables", "boosted_heldout_rows", "boosted_active_rows", "forest_rows",
    "training_side", "held_out_side",
]
