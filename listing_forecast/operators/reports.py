"""Summary reports over clean listing tables.

Every report is a grouped aggregate with partial (map-side) aggregation, so a market or make
holding a large share of the rows is combined locally before the shuffle and never gathered as
raw rows in one task. Approximate reports use mergeable sketches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def days_on_sale_by_market(clean: DataFrame) -> DataFrame:
    """Per ``dma_code``: rows, distinct vehicles and the mean, min and max days on sale."""
    return clean.groupBy("dma_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("vehicle_id").alias("n_vehicles"),
        F.avg("days").alias("mean_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def days_on_sale_by_make_year(clean: DataFrame) -> DataFrame:
    """Per ``(make_id, model_year)``: rows, mean days and mean price over rows with a price."""
    return clean.groupBy("make_id", "model_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("days").alias("mean_days"),
        F.avg("price").alias("mean_price"),
    )


def days_quantiles_by_market(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per market: exact row count and approximate median and 90th percentile of days.

    ``percentile_approx`` keeps a summary of about ``accuracy`` entries per group, merged across
    partitions, and returns values that occur in the data with rank error at most
    ``1 / accuracy`` of the group size (0.1% by default).
    """
    return clean.groupBy("dma_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
    ).select("dma_code", "n_rows", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))


def distinct_vehicles_by_market(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per market: estimated distinct vehicles from an HLL sketch.

    The sketch counts exactly while few distinct ids have been seen and switches to the
    probabilistic estimate (relative standard error about ``1.04 / sqrt(2^lg_config_k)``, 0.8% at
    the default, so a 5% bound is six standard errors) beyond that.
    Repeated rows hash to the same register and never raise the estimate. Sketches merge across
    partitions, so only one small sketch per market and partition is shuffled.
    """
    return clean.groupBy("dma_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", lg_config_k)).alias("n_vehicles_est")
    )


def repeated_vehicles(clean_with_value: DataFrame) -> DataFrame:
    """Vehicles with two or more clean rows, with the spread of their labels.

    Equal lines are counted first, so each line text is shuffled once at most.
    """
    lines = clean_with_value.groupBy("vehicle_id", "value", "days").agg(F.count(F.lit(1)).alias("n"))
    return (
        lines.groupBy("vehicle_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_lines_distinct"),
            F.count_distinct("days").alias("n_days_values"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
        )
        .where(F.col("n_rows") >= 2)
    )


def active_inventory_by_market(active: DataFrame) -> DataFrame:
    """Per market: scorable rows, distinct vehicles and the mean, min and max asking price."""
    return active.groupBy("dma_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("vehicle_id").alias("n_vehicles"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def duplicate_lines(body: DataFrame) -> DataFrame:
    """Line texts occurring on two or more lines, with how many lines and files carry them."""
    return (
        body.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("file_name").alias("n_files"),
        )
        .where(F.col("n_lines") >= 2)
    )


def latest_per_vehicle(clean: DataFrame, fields: list) -> DataFrame:
    """Each vehicle's row from its greatest ``file_name`` (smallest ``line_no`` there).

    A ``max`` over a struct ordered by (file name, minus line number) picks the row in one
    partial aggregate instead of sorting every vehicle's rows in a window.
    """
    best = F.max(
        F.struct(
            F.col("file_name"), (-F.col("line_no")).alias("_neg_line"),
            *[F.col(c) for c in fields],
        )
    ).alias("_best")
    picked = clean.groupBy("vehicle_id").agg(best)
    return picked.select(
        "vehicle_id", F.col("_best.file_name").alias("file_name"),
        (-F.col("_best._neg_line")).cast("int").alias("line_no"),
        *[F.col(f"_best.{c}").alias(c) for c in fields],
    )


def relist_gaps(rows: DataFrame) -> DataFrame:
    """Sold vehicles offered again in a later week: ``vehicle_id, sold_on, relisted_on, gap_days``.

    rows: vehicle_id, week, first_seen and sold_on, the last three as dates or null. A sale (a
    vehicle and day) counts from the first week that reports it; it is relisted on the earliest
    first_seen after it among the vehicle's rows of later weeks. Both sides of the join hold at
    most one row per vehicle and calendar day, however many rows share a vehicle id.
    """
    sales = rows.where("sold_on is not null").groupBy("vehicle_id", "sold_on").agg(
        F.min("week").alias("sale_week"))
    offers = rows.where("first_seen is not null").groupBy("vehicle_id", "first_seen").agg(
        F.max("week").alias("last_week"))
    again = (F.col("first_seen") > F.col("sold_on")) & (F.col("last_week") > F.col("sale_week"))
    found = sales.join(offers, "vehicle_id").where(again).groupBy("vehicle_id", "sold_on").agg(
        F.min("first_seen").alias("relisted_on"))
    return found.withColumn("gap_days", F.date_diff("relisted_on", "sold_on"))


def unseen_categories(active: DataFrame, train: DataFrame, columns) -> DataFrame:
    """``(column, value, n_rows)``: values of scorable rows absent from the training rows.

    Both sides are stacked into (column, value) pairs; the training side is reduced to its
    distinct pairs and removed with an anti-join on the pair, so neither side is broadcast
    unless the planner finds it small.
    """
    def pairs(df):
        return df.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns
            ])).alias("p")
        ).select("p.column", "p.value")

    seen = pairs(train).distinct()
    counts = pairs(active).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(seen, ["column", "value"], "left_anti")


def category_cardinality(counts: DataFrame, n_numeric: int) -> DataFrame:
    """Per categorical column: distinct values, one-hot width (values - 1) and the total vector
    width (all widths plus the numeric slots), from ``category_counts`` output."""
    per_column = counts.groupBy("column").agg(F.count(F.lit(1)).alias("n_values"))
    with_width = per_column.withColumn("width", F.col("n_values") - 1)
    # One row per categorical column, so a window over all of them stays tiny.
    everything = Window.partitionBy()
    return with_width.withColumn(
        "total_width", (F.sum("width").over(everything) + F.lit(n_numeric)).cast("bigint")
    ).select("column", "n_values", "width", "total_width")
