"""Raw line tables: header removal, field splitting and positional parsing.

A line table has one row per line of a feed file: ``file_name``, ``line_no`` (1-based) and
``value`` (the text without its newline). Such a table is what the jobs receive; raw text files
can be turned into one with :func:`read_line_files`.

The header is the first line of the smallest file name. Every line exactly equal to it is removed
wherever it occurs, so headers repeated inside or across files go too, while headers written
differently (other case, a byte-order mark, an extra field) stay and fall out as bad data later.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_forecast.functions.text import (
    count_from_fields, field_array, field_count, has_controls, trim_controls,
)
from listing_forecast.session import spread, write_scratch
from listing_forecast.sources.layouts import Layout

LINE_COLUMNS = ("file_name", "line_no", "value")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A line table stored as Parquet; one in a single file split is spread over several tasks.
    Raises when the path does not exist."""
    return spread(spark.read.parquet(path).select(*LINE_COLUMNS))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw text feed files in ``path``, folders inside it included, as a line table.

    A carriage return before the line feed belongs to the line end. Large files are read by
    several tasks, so the lines are first stored under the work folder with their place in their
    part of the file; the line counts of the parts before it complete the line number. Raises when
    the path does not exist.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    stored = write_scratch(files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("value"),
    ), "feed_lines")
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = write_scratch(
        stored.groupBy("file_name", "part")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("file_name", "part",
                (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")),
        "feed_parts",
    )
    return stored.join(parts, ["file_name", "part"]).select(
        "file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "value"
    )


def header_of(lines: DataFrame) -> "str | None":
    """The header: line 1 of the smallest file name, or ``None`` for an empty table.

    Only first lines are aggregated (the filter reaches the scan), and only the single header
    string reaches the driver.
    """
    first = lines.where(F.col("line_no") == 1).agg(
        F.min(F.struct("file_name", "value")).alias("first")
    ).first()["first"]
    return None if first is None else first["value"]


def drop_header(lines: DataFrame, header: "str | None") -> DataFrame:
    """Lines whose value is not exactly the header."""
    if header is None:
        return lines
    return lines.where(F.col("value") != F.lit(header))


def header_flag(header: "str | None") -> Column:
    """True on header lines."""
    if header is None:
        return F.lit(False)
    return F.col("value") == F.lit(header)


def with_field_count(lines: DataFrame) -> DataFrame:
    """Adds ``n_fields``, the number of comma-separated fields after dropping trailing empties."""
    return lines.withColumn("n_fields", field_count(F.col("value")))


def split_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every line with ``n_fields`` and the layout's fields as trimmed text (null past the end).

    Each line is split once, and only the fields of lines with spaces or control characters are
    trimmed, for that takes longer than the split. The parsed fields come out of a one-row
    generator, so later filters on them are applied to the parsed values instead of being pushed
    down to the scan and re-splitting the raw text once per condition.
    """
    value = F.col("value")
    split = lines.select(
        *LINE_COLUMNS, field_array(value).alias("_fields"), has_controls(value).alias("_padded"))
    fields = F.col("_fields")

    def field(pos: int) -> Column:
        found = F.get(fields, pos)
        return F.when(F.col("_padded"), trim_controls(found)).otherwise(found)

    parsed = F.struct(
        count_from_fields(value, fields).alias("n_fields"),
        *[field(pos).alias(name) for name, pos in layout.fields],
    )
    return split.select(*LINE_COLUMNS, F.inline(F.array(parsed)))


def short_lines(lines: DataFrame, layout: Layout, header: "str | None") -> DataFrame:
    """Non-header lines with fewer fields than the layout needs, with their field count."""
    counted = with_field_count(drop_header(lines, header))
    return counted.where(F.col("n_fields") < layout.min_fields).select(
        "file_name", "line_no", "value", "n_fields"
    )


def parse_lines(
    lines: DataFrame, layout: Layout, header: "str | None", keep_value: bool = False
) -> DataFrame:
    """Non-header lines with enough fields, as ``file_name, line_no`` and the layout's text fields.

    Empty fields stay empty strings. Lines that are too short are left out; see
    :func:`short_lines` for the quarantine.
    """
    parsed = split_lines(drop_header(lines, header), layout)
    long_enough = parsed.where(F.col("n_fields") >= layout.min_fields)
    extra = ["value"] if keep_value else []
    return long_enough.select("file_name", "line_no", *layout.columns, *extra)
