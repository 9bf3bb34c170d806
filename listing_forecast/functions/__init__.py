"""Column expressions used by the operators. All are built-in Spark SQL functions, so they stay
inside whole-stage code generation; none of them is a Python UDF."""

from listing_forecast.functions.dates import as_of_literal, predicted_date, whole_days
from listing_forecast.functions.numbers import lenient_number, NUMBER_PATTERN
from listing_forecast.functions.split import hash_bucket, hash_side
from listing_forecast.functions.text import field_array, field_count, trim_controls

__all__ = [
    "as_of_literal", "predicted_date", "whole_days",
    "lenient_number", "NUMBER_PATTERN", "hash_bucket", "hash_side",
    "field_array", "field_count", "trim_controls",
]
