"""Splitting and trimming of comma-separated lines.

Feeds use a bare comma as separator with no quoting. Splitting follows the usual JVM rule: split
at every comma, then drop trailing empty fields. A line without a comma is one field (even when
empty) and a line made only of commas has no fields at all. Fields are trimmed of the control
characters U+0000 to U+0020 at both ends (space, tab, carriage return), never of other Unicode
spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters trimmed from both ends of a field: U+0000 to U+0020.
EDGE_CONTROLS = "".join(chr(code) for code in range(0x21))


def _without_trailing_commas(value: Column) -> Column:
    return F.when(value.endswith(","), F.rtrim(value, F.lit(","))).otherwise(value)


def has_controls(value: Column) -> Column:
    """True when a text holds any of U+0000 to U+0020, so that its fields may need a trim."""
    return value.rlike(r"[\x00-\x20]")


def field_array(value: Column) -> Column:
    """The untrimmed fields of a line, trailing empty fields removed."""
    return F.split(_without_trailing_commas(value), ",", -1)


def field_count(value: Column) -> Column:
    """Number of fields of a line under the split rule above."""
    stripped = _without_trailing_commas(value)
    return (
        F.when(~value.contains(","), F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(F.size(F.split(stripped, ",", -1)))
        .cast("int")
    )


def count_from_fields(value: Column, fields: Column) -> Column:
    """:func:`field_count` from a line and its :func:`field_array`, without splitting again."""
    only_commas = value.contains(",") & (F.size(fields) == 1) & (F.get(fields, 0) == "")
    return F.when(only_commas, F.lit(0)).otherwise(F.size(fields)).cast("int")


def trim_controls(field: Column) -> Column:
    """Remove U+0000 to U+0020 from both ends of a text field (a character-set trim, not a
    regular expression)."""
    return F.btrim(field, F.lit(EDGE_CONTROLS))


def trim_id(vehicle_id: Column) -> Column:
    """A vehicle id without the padding some feeds give it: U+0000 to U+0020 and the no-break
    space U+00A0, at both ends."""
    return F.btrim(vehicle_id, F.lit(EDGE_CONTROLS + "\u00a0"))
