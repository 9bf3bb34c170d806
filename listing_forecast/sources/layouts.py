"""Positional layouts of the listing feeds.

Feeds are read by position, never by header name. A layout names the fields a job uses, in
output order, with their zero-based positions, and the minimum number of fields a line must have.
"""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Layout:
    name: str
    min_fields: int
    fields: tuple  # ((column, position), ...) in output order

    @property
    def columns(self) -> list:
        return [name for name, _ in self.fields]


# Sold-listing history: comma-separated, at least 15 fields.
HISTORY = Layout(
    name="history",
    min_fields=15,
    fields=(
        ("vehicle_id", 0), ("dma_code", 2), ("mileage", 3), ("price", 4), ("photo_count", 5),
        ("days", 6), ("vdp_views", 7), ("total_vehicles", 8), ("make_id", 11),
        ("make_model_id", 12), ("model_year", 13), ("trim_id", 14),
    ),
)

# The history with the days on which a listing was first seen and sold.
HISTORY_DATES = replace(
    HISTORY, fields=(*HISTORY.fields, ("first_seen", 9), ("sold_on", 10))
)

# Daily inventory snapshot: comma-separated, at least 28 fields, no detail-page views.
SNAPSHOT = Layout(
    name="snapshot",
    min_fields=28,
    fields=(
        ("vehicle_id", 0), ("dma_code", 7), ("mileage", 22), ("price", 21), ("photo_count", 20),
        ("days", 27), ("total_vehicles", 23), ("make_id", 8), ("make_model_id", 9),
        ("model_year", 10), ("trim_id", 11),
    ),
)

# Active inventory table: typed columns used by ordinal, at least 13 of them.
ACTIVE = Layout(
    name="active",
    min_fields=13,
    fields=(
        ("vehicle_id", 0), ("dma_code", 2), ("mileage", 3), ("price", 4), ("photo_count", 5),
        ("vdp_views", 6), ("total_vehicles", 7), ("median_price", 8), ("make_id", 9),
        ("make_model_id", 10), ("model_year", 11), ("trim_id", 12),
    ),
)
