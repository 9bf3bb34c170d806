"""Vehicles that left the inventory, as labelled rows for the next training.

A vehicle seen in the daily snapshots that the newest inventory no longer lists was sold; its days
on sale in its last snapshot row are the label.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.functions.text import trim_id
from listing_forecast.operators import cleaning
from listing_forecast.plans.tables import ListingTables
from listing_forecast.session import fresh_path
from listing_forecast.sinks import append_new
from listing_forecast.sources import (
    HISTORY, SNAPSHOT, header_of, positional_columns, read_active, read_lines,
)

ROW_KEY = ["file_name", "line_no"]


def sold_rows(snapshot: DataFrame, active_ids: DataFrame) -> DataFrame:
    """One clean history row per vehicle in ``snapshot`` whose id is not in ``active_ids``.

    snapshot: classified snapshot lines; active_ids: ``vehicle_id`` of the inventory on the newest
    snapshot's day. Ids are compared without padding. The row is the vehicle's last one (greatest
    file name, there the smallest line number). A vehicle whose last row is rejected is left out:
    the days of an earlier row would be too low. Snapshots lack page views, which are null.
    """
    parsed = snapshot.where(F.coalesce("rule", F.lit("")).isin("header", "short_line") == F.lit(False))
    gone = parsed.withColumn("vehicle_id", trim_id(F.col("vehicle_id"))).join(
        active_ids.select(trim_id(F.col("vehicle_id").cast("string")).alias("vehicle_id")).distinct(),
        "vehicle_id", "left_anti",
    )
    others = [c for c in gone.columns if c not in ("vehicle_id", *ROW_KEY)]
    last = gone.groupBy("vehicle_id").agg(F.max(F.struct(
        "file_name", (-F.col("line_no")).alias("line_no"), *others)).alias("row"))
    rows = last.select("vehicle_id", "row.*").withColumn("line_no", -F.col("line_no"))
    typed = cleaning.typed_clean(rows, SNAPSHOT).withColumn("vdp_views", F.lit(None).cast("double"))
    return typed.select(*ROW_KEY, *cleaning.TEXT_COLUMNS, *cleaning.numeric_columns(HISTORY))


def add_sold_to_history(
    spark: SparkSession, snapshot_path: str, active_path: str, history_path: str,
) -> DataFrame:
    """Labels the vehicles that left the inventory, adds them to the clean history table at
    ``history_path`` and returns them. A repeated run adds no row twice; a missing input raises
    before the table is touched."""
    lines, active = read_lines(spark, snapshot_path), read_active(spark, active_path)
    ids = active.select(positional_columns(active)["vehicle_id"].alias("vehicle_id"))
    sold = sold_rows(cleaning.classify_lines(lines, SNAPSHOT, header_of(lines)), ids)
    append_new(sold, history_path, ROW_KEY)
    return sold


def label_sold_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicles that left the inventory during the snapshot week, as added to a history table."""
    t = ListingTables(spark, data_dir)
    table = fresh_path(spark, "history_with_sold")
    add_sold_to_history(spark, t.path("snapshot_lines"), t.path("active_listings"), table)
    return spark.read.parquet(table)
