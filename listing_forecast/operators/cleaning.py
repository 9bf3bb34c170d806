"""Validation, typing and missing-value handling of listing rows.

Each line of a feed gets at most one rejection rule, the first that applies:

* ``header``            - equal to the header line;
* ``short_line``        - fewer fields than the layout needs;
* ``days_invalid``      - days on sale not a number, or outside 1 to 180;
* ``make_not_allowed``  - make code not exactly one of the accepted makes.

Lines passing all four are clean. The data-quality report goes two rules further
(``year_not_allowed`` and ``numeric_missing``) to show what the stricter forest job would drop.
All checks are column expressions, so one scan classifies every line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_forecast.constants import ACCEPTED_MAKES, ACCEPTED_YEARS, MAX_DAYS, MIN_DAYS
from listing_forecast.functions.numbers import lenient_number
from listing_forecast.sources.layouts import HISTORY, SNAPSHOT, Layout
from listing_forecast.sources.lines import header_flag, split_lines

TEXT_COLUMNS = ("vehicle_id", "dma_code", "make_id", "make_model_id", "model_year", "trim_id",
                "total_vehicles")
REQUIRED_ACTIVE = ("dma_code", "make_id", "make_model_id", "model_year", "trim_id", "mileage",
                   "price", "photo_count", "vdp_views", "total_vehicles")

REPORT_OUTCOMES = ("header", "short_line", "days_invalid", "make_not_allowed",
                   "year_not_allowed", "numeric_missing", "kept")


def numeric_columns(layout: Layout) -> tuple:
    """The numeric fields of a layout, label first."""
    names = set(layout.columns)
    return tuple(c for c in ("days", "mileage", "price", "photo_count", "vdp_views") if c in names)


def days_in_range(days: Column, lo: float = MIN_DAYS, hi: float = MAX_DAYS) -> Column:
    """True when the text reads as a number between ``lo`` and ``hi`` inclusive; never null."""
    return F.coalesce(lenient_number(days).between(lo, hi), F.lit(False))


def is_allowed(code: Column, allowed) -> Column:
    """Exact, case-sensitive membership; never null."""
    return F.coalesce(code.isin(list(allowed)), F.lit(False))


def filter_range(df: DataFrame, column: str, lo: float = MIN_DAYS, hi: float = MAX_DAYS) -> DataFrame:
    """Rows whose text ``column`` reads as a number in ``[lo, hi]``."""
    return df.where(days_in_range(F.col(column), lo, hi))


def filter_allowed(df: DataFrame, column: str, allowed) -> DataFrame:
    """Rows whose ``column`` equals one of ``allowed`` exactly. A plain ``IN`` (a null never
    passes a filter), so the condition reaches a Parquet scan as a pushed filter."""
    return df.where(F.col(column).isin(list(allowed)))


def require_present(df: DataFrame, columns) -> DataFrame:
    """Rows with no null in ``columns``; empty strings count as present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fill_zero(df: DataFrame, columns) -> DataFrame:
    """Null and NaN become 0 in the numeric ``columns``; text columns are never touched."""
    return df.na.fill(0.0, subset=list(columns))


def drop_incomplete(df: DataFrame, columns) -> DataFrame:
    """Rows with a null or NaN in any of ``columns`` removed."""
    return df.na.drop(how="any", subset=list(columns))


def rejection_rule(layout: Layout, header: "str | None") -> Column:
    """First ingest rule a split line fails (``header`` included), or null for a clean line.
    Works on the output of :func:`split_lines`."""
    return (
        F.when(header_flag(header), F.lit("header"))
        .when(F.col("n_fields") < layout.min_fields, F.lit("short_line"))
        .when(~days_in_range(F.col("days")), F.lit("days_invalid"))
        .when(~is_allowed(F.col("make_id"), ACCEPTED_MAKES), F.lit("make_not_allowed"))
    )


def classify_lines(lines: DataFrame, layout: Layout, header: "str | None") -> DataFrame:
    """Every line with its trimmed text fields and ``rule`` (null for clean lines)."""
    return split_lines(lines, layout).select(
        "file_name", "line_no", "value", "n_fields", *layout.columns,
        rejection_rule(layout, header).alias("rule"),
    )


def typed_clean(classified: DataFrame, layout: Layout) -> DataFrame:
    """Clean lines of a classified table, typed: codes as text, numbers as doubles."""
    clean = classified.where(F.col("rule").isNull())
    nums = numeric_columns(layout)
    return clean.select(
        "file_name", "line_no", *TEXT_COLUMNS,
        *[lenient_number(F.col(c)).alias(c) for c in nums],
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: non-header lines that failed a rule, with the rule and field count."""
    return classified.where(F.col("rule").isNotNull() & (F.col("rule") != "header")).select(
        "file_name", "line_no", "value", "n_fields", "rule"
    )


def clean_history(lines: DataFrame, header: "str | None") -> DataFrame:
    """Clean, typed history rows (see module docstring for the rules)."""
    return typed_clean(classify_lines(lines, HISTORY, header), HISTORY)


def clean_snapshot(lines: DataFrame, header: "str | None") -> DataFrame:
    """Clean, typed daily-snapshot rows; listings on sale longer than 180 days are left out."""
    return typed_clean(classify_lines(lines, SNAPSHOT, header), SNAPSHOT)


def report_outcome(layout: Layout, header: "str | None") -> Column:
    """Outcome of a split line for the quality report: the rejection rule, else the first of
    the stricter forest rules it fails, else ``kept``."""
    numbers_missing = F.lit(False)
    for c in numeric_columns(layout):
        if c != "days":
            numbers_missing = numbers_missing | lenient_number(F.col(c)).isNull()
    return F.coalesce(
        rejection_rule(layout, header),
        F.when(~is_allowed(F.col("model_year"), ACCEPTED_YEARS), F.lit("year_not_allowed"))
        .when(numbers_missing, F.lit("numeric_missing"))
        .otherwise(F.lit("kept")),
    )


def outcome_counts(lines: DataFrame, layout: Layout, header: "str | None") -> DataFrame:
    """One row per report outcome (all of them, zero counts included) with its line count.

    A single global aggregate with one conditional count per outcome, unpivoted afterwards, so
    there is no join and no shuffle of lines.
    """
    outcomes = split_lines(lines, layout).select(report_outcome(layout, header).alias("outcome"))
    counts = outcomes.agg(
        *[F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in REPORT_OUTCOMES]
    )
    stack = ", ".join(f"'{o}', `{o}`" for o in REPORT_OUTCOMES)
    return counts.selectExpr(f"stack({len(REPORT_OUTCOMES)}, {stack}) as (outcome, n_lines)")


def active_typed(df: DataFrame, positions: dict) -> DataFrame:
    """Active rows by position: id and codes as text, numbers as doubles, inventory as text."""
    def text(c):
        return positions[c].cast("string").alias(c)

    def num(c):
        return positions[c].cast("double").alias(c)

    return df.select(
        text("vehicle_id"), text("dma_code"), text("make_id"), text("make_model_id"),
        text("model_year"), text("trim_id"), num("mileage"), num("price"), num("photo_count"),
        num("vdp_views"), text("total_vehicles"),
    )


def clean_active(typed: DataFrame, required=REQUIRED_ACTIVE) -> DataFrame:
    """Scorable active rows: ``required`` fields present, make and model year accepted exactly.
    Exact repeats and repeated vehicle ids are kept."""
    present = require_present(typed, required)
    return filter_allowed(filter_allowed(present, "make_id", ACCEPTED_MAKES), "model_year",
                          ACCEPTED_YEARS)
