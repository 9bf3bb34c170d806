"""Writers for forecasts and clean tables.

Writers replace what an earlier run left at their path (``mode("overwrite")``), except
``append_new``, which adds the rows that a table lacks. They write nothing until its input has been resolved, so a missing input raises before earlier outputs are
touched. Writes stay parallel: ``single_file`` adds one final shuffle into one partition instead
of pulling the whole computation into one task.
"""

from listing_forecast.sinks.files import (
    append_new, read_documents, read_flat, read_key_values, write_documents, write_flat,
    write_key_values, write_table,
)

__all__ = [
    "append_new", "read_documents", "read_flat", "read_key_values", "write_documents", "write_flat",
    "write_key_values", "write_table",
]
