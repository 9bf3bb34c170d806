"""The typed active-inventory table.

Files may differ in their columns; the reader takes the union of all file schemas. Jobs then use
columns by position (0 vehicle_id, 2 dma_code, 3 mileage, ... 12 trim_id), whatever their stored
names, so feeds that renamed a column still work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.sources.layouts import ACTIVE, Layout


def read_active(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row, with the union of the files' columns (missing ones are null)."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def positional_columns(df: DataFrame, layout: Layout = ACTIVE) -> dict:
    """Layout column name to the stored column at its position."""
    if len(df.columns) < layout.min_fields:
        raise ValueError(
            f"expected at least {layout.min_fields} columns by position, found {len(df.columns)}"
        )
    return {name: F.col(f"`{df.columns[pos]}`") for name, pos in layout.fields}


def select_positions(df: DataFrame, layout: Layout = ACTIVE) -> DataFrame:
    """The layout's fields picked by position and rendered as text; nulls stay null."""
    cols = positional_columns(df, layout)
    return df.select(*[cols[name].cast("string").alias(name) for name in layout.columns])
