"""Exact global positions of rows in a sort order, without moving all rows into one task.

A window with no partition (``row_number() OVER (ORDER BY ...)``) sends every row to a single
task. Instead the rows are range-partitioned and sorted, each partition's rows get consecutive
ids, and a tiny table of per-partition counts (one row per partition) gives every partition its
starting offset. The sorted rows are checkpointed once so both passes see the same partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_forecast.session import work_dir

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """``df`` with ``name``: 0-based position of each row in ``order`` (a total order)."""
    work_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), 33).alias("_part")
    local = (F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS))).alias("_local")
    sizes = ranked.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is small, so a single-task window is fine here.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).na.fill(0, subset=["_offset"])
    joined = ranked.withColumns({"_part": part, "_local": local}).join(
        F.broadcast(offsets), "_part"
    )
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop(
        "_row_id", "_part", "_local", "_offset"
    )


def position_within(df: DataFrame, group: str, order: list, name: str) -> DataFrame:
    """0-based position of each row within its ``group`` under ``order`` (``group`` first)."""
    placed = global_positions(df, [F.col(group), *order], "_global")
    starts = placed.groupBy(group).agg(F.min("_global").alias("_start"))
    return placed.join(starts, group).withColumn(
        name, (F.col("_global") - F.col("_start")).cast("int")
    ).drop("_global", "_start")


def running_totals(df: DataFrame, group: str, order: str, columns: list) -> DataFrame:
    """``df`` with each of ``columns`` summed over the rows of its ``group`` up to this one in
    ``order``. Rows of a group must differ in ``order``.

    Every sorted partition adds up its own rows; the totals of the partitions before it complete
    them, so a group may span any number of tasks.
    """
    work_dir(df.sparkSession)
    placed = df.orderBy(group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy("_part", group).orderBy(order)
    # One row per group and partition.
    parts = placed.groupBy(group, "_part").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(group, "_part", *[
        F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns
    ])
    summed = placed.withColumns({c: F.sum(c).over(own) for c in columns})
    return summed.join(F.broadcast(before), [group, "_part"]).withColumns(
        {c: F.col(c) + F.col(f"_{c}") for c in columns}
    ).drop("_part", *[f"_{c}" for c in columns])
