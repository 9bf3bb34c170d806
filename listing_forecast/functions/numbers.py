"""Lenient reading of numbers from text fields.

A field is a number when, trimmed, it is an optional sign, digits and an optional fraction
(``42000``, ``42000.0``, ``12.5``, ``-3``). Anything else - empty, ``NULL``, ``n/a``, exponents,
``NaN`` or ``Infinity`` - reads as null, so bad text never fails a job (a plain cast raises under
ANSI mode).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Padding, U+0000 to U+0020, is what the cast to double ignores too.
NUMBER_PATTERN = r"^[\x00-\x20]*[+-]?[0-9]+(\.[0-9]+)?[\x00-\x20]*\z"


def lenient_number(field: Column) -> Column:
    """Text to double, null where the text is not a plain decimal number."""
    return F.when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))
