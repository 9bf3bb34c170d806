"""Ingest of the listing feeds: header removal, parsing, validation, typing and quarantine.

Query functions take ``(spark, data_dir)`` and return a DataFrame over the tables stored in
``data_dir``. The three ``*_ingest`` jobs also write a clean table (and a quarantine of the
rejected lines with the rule each failed), replacing earlier outputs; a missing input raises
before anything is written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.constants import ACCEPTED_MAKES, ACCEPTED_YEARS, NUMERIC_WITH_VIEWS
from listing_forecast.functions.numbers import lenient_number
from listing_forecast.operators import cleaning, reports
from listing_forecast.operators.features import with_hash_side, with_random_side
from listing_forecast.operators.forecasts import preview, with_as_of
from listing_forecast.plans.tables import ListingTables
from listing_forecast.session import fresh_path
from listing_forecast.sinks import write_table
from listing_forecast.sources import (
    HISTORY, SNAPSHOT, drop_header, header_of, positional_columns, read_active,
    read_line_files, read_lines, short_lines,
)


# Jobs that write clean tables -----------------------------------------------------------------

def ingest_lines(
    spark: SparkSession, lines_path: str, clean_path: str, quarantine_path: str, layout=HISTORY,
    on_short: str = "quarantine",
) -> DataFrame:
    """Parse, validate and type a line table; write the clean rows and the quarantine.

    ``on_short="quarantine"`` sets lines with too few fields aside with the other rejects;
    ``on_short="error"`` raises, naming the first such line, before anything is written. The two
    outputs are written by two passes over the input rather than from a cache of every
    classified line, which at full scale would be as large as the raw feed; each pass reads only
    the line columns and parses each line once. Returns the clean table as written.
    """
    return _ingest(read_lines(spark, lines_path), clean_path, quarantine_path, layout, on_short)


def ingest_text_files(
    spark: SparkSession, folder: str, clean_path: str, quarantine_path: str, layout=HISTORY,
    on_short: str = "quarantine",
) -> DataFrame:
    """:func:`ingest_lines` for a folder of delivered text files."""
    return _ingest(read_line_files(spark, folder), clean_path, quarantine_path, layout, on_short)


def _ingest(lines: DataFrame, clean_path: str, quarantine_path: str, layout, on_short: str) -> DataFrame:
    header = header_of(lines)
    if on_short == "error":
        first = short_lines(lines, layout, header).orderBy("file_name", "line_no").first()
        if first is not None:
            raise ValueError(
                f"line {first['line_no']} of {first['file_name']} has {first['n_fields']} fields,"
                f" fewer than {layout.min_fields}"
            )
    elif on_short != "quarantine":
        raise ValueError(f"unknown on_short: {on_short!r}")
    classified = cleaning.classify_lines(lines, layout, header)
    write_table(cleaning.typed_clean(classified, layout), clean_path)
    write_table(cleaning.rejected_lines(classified), quarantine_path)
    return lines.sparkSession.read.parquet(clean_path)


def ingest_active(spark: SparkSession, active_path: str, clean_path: str) -> DataFrame:
    """Select, validate and type the scorable active rows; write them as the clean table."""
    raw = read_active(spark, active_path)
    clean = cleaning.clean_active(cleaning.active_typed(raw, positional_columns(raw)))
    write_table(clean, clean_path)
    return spark.read.parquet(clean_path)


# Queries --------------------------------------------------------------------------------------

def history_header_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history line except exact copies of the header, wherever they occur."""
    t = ListingTables(spark, data_dir)
    return drop_header(t.history_lines, t.history_header)


def history_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines as trimmed positional text fields; short lines are set aside."""
    return ListingTables(spark, data_dir).history_parsed()


def history_short_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header history lines with fewer than 15 fields, with their field count."""
    return ListingTables(spark, data_dir).history_short()


def snapshot_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily snapshot lines as trimmed positional text fields (at least 28 fields)."""
    return ListingTables(spark, data_dir).snapshot_parsed()


def history_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header line texts found on two or more history lines, with line and file counts."""
    t = ListingTables(spark, data_dir)
    return reports.duplicate_lines(drop_header(t.history_lines, t.history_header))


def history_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of history lines by the first validation rule they fail (all outcomes listed)."""
    t = ListingTables(spark, data_dir)
    return cleaning.outcome_counts(t.history_lines, HISTORY, t.history_header)


def history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed history, written with its quarantine to fresh folders and read back."""
    t = ListingTables(spark, data_dir)
    return ingest_lines(
        spark, t.path("history_lines"), fresh_path(spark, "history_clean"),
        fresh_path(spark, "history_quarantine"), HISTORY,
    )


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed snapshot rows, written with their quarantine and read back."""
    t = ListingTables(spark, data_dir)
    return ingest_lines(
        spark, t.path("snapshot_lines"), fresh_path(spark, "snapshot_clean"),
        fresh_path(spark, "snapshot_quarantine"), SNAPSHOT,
    )


def active_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorable active inventory rows, written as a clean table and read back."""
    t = ListingTables(spark, data_dir)
    return ingest_active(spark, t.path("active_listings"), fresh_path(spark, "active_clean"))


def active_merged_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored active row with the union of the files' columns."""
    return ListingTables(spark, data_dir).active_raw


def active_ordinal_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve listing fields of the active inventory by position, as text."""
    return ListingTables(spark, data_dir).active_text()


def required_columns_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rows (as text) with every field the forest job needs present."""
    return cleaning.require_present(
        ListingTables(spark, data_dir).active_text(), cleaning.REQUIRED_ACTIVE
    )


def days_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed history rows whose days on sale reads as a number from 1 to 180."""
    parsed = ListingTables(spark, data_dir).history_parsed()
    return cleaning.filter_range(parsed, "days").select("file_name", "line_no", "vehicle_id", "days")


def make_allow_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed history rows whose make code is exactly one of the accepted makes."""
    parsed = ListingTables(spark, data_dir).history_parsed()
    return cleaning.filter_allowed(parsed, "make_id", ACCEPTED_MAKES).select(
        "file_name", "line_no", "vehicle_id", "make_id"
    )


def year_allow_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed history rows whose model year code is exactly one of 2007O to 2017O."""
    parsed = ListingTables(spark, data_dir).history_parsed()
    return cleaning.filter_allowed(parsed, "model_year", ACCEPTED_YEARS).select(
        "file_name", "line_no", "vehicle_id", "model_year"
    )


def lenient_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric fields of every parsed history row as doubles, null where unreadable."""
    parsed = ListingTables(spark, data_dir).history_parsed()
    return parsed.select(
        "file_name", "line_no",
        *[lenient_number(F.col(c)).alias(c)
          for c in ("mileage", "price", "photo_count", "days", "vdp_views")],
    )


def zero_fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean history with missing numeric features set to 0; codes untouched."""
    clean = ListingTables(spark, data_dir).history_clean()
    return cleaning.fill_zero(clean, NUMERIC_WITH_VIEWS).select(
        "file_name", "line_no", *NUMERIC_WITH_VIEWS
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean history rows with every numeric feature present."""
    clean = ListingTables(spark, data_dir).history_clean()
    return cleaning.drop_incomplete(clean, NUMERIC_WITH_VIEWS).select(
        "file_name", "line_no", "vehicle_id", *NUMERIC_WITH_VIEWS, "days"
    )


def run_date_stamp(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Clean history rows stamped with the run date (today, fixed when the job starts)."""
    clean = ListingTables(spark, data_dir).history_clean()
    return with_as_of(clean, as_of).select("file_name", "line_no", "as_of_date")


def hash_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every distinct history vehicle under the stable hash split."""
    ids = ListingTables(spark, data_dir).history_clean().select("vehicle_id").distinct()
    return with_hash_side(ids)


def random_row_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Side of every clean history row under a seeded 70/30 row split."""
    clean = ListingTables(spark, data_dir).history_clean().select("file_name", "line_no")
    return with_random_side(clean, seed, ["file_name", "line_no"])


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` parsed history rows by file name and line number."""
    parsed = ListingTables(spark, data_dir).history_parsed()
    return preview(
        parsed.select("file_name", "line_no", "vehicle_id", "dma_code", "days"),
        n, [F.col("file_name"), F.col("line_no")],
    )
