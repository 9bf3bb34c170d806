"""Summary and feature-layout queries over the clean listing tables."""

from pyspark.sql import DataFrame, SparkSession

from listing_forecast.constants import CATEGORICAL, NUMERIC_WITH_VIEWS
from listing_forecast.operators import drift, reports
from listing_forecast.operators.features import (
    FEATURES, category_counts, category_index as index_categories, fit_encoding, one_hot_layout,
    vector_parts,
)
from listing_forecast.session import materialize, spread
from listing_forecast.plans.tables import (
    ListingTables, boosted_heldout_rows, forest_rows, training_side,
)


def days_on_sale_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, vehicles and days on sale of clean sold listings per market area."""
    return reports.days_on_sale_by_market(ListingTables(spark, data_dir).history_clean())


def days_on_sale_by_make_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean days and mean price of clean sold listings per make and model year."""
    return reports.days_on_sale_by_make_year(ListingTables(spark, data_dir).history_clean())


def approx_days_quantiles_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days on sale per market area."""
    return reports.days_quantiles_by_market(ListingTables(spark, data_dir).history_clean())


def approx_distinct_vehicles_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct vehicles per market area."""
    return reports.distinct_vehicles_by_market(ListingTables(spark, data_dir).history_clean())


def repeated_vehicle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with several clean history rows and the spread of their labels."""
    return reports.repeated_vehicles(ListingTables(spark, data_dir).history_clean_with_value())


def relist_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold vehicles that are offered again in a later weekly file, with the days between."""
    return reports.relist_gaps(ListingTables(spark, data_dir).history_dates())


def active_inventory_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorable active listings and their asking prices per market area."""
    return reports.active_inventory_by_market(ListingTables(spark, data_dir).active_clean())


def snapshot_latest_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's row from its most recent daily snapshot."""
    clean = ListingTables(spark, data_dir).snapshot_clean()
    return reports.latest_per_vehicle(clean, ["days", "price", "mileage"])


def heldout_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-side rows of the boosted held-out preset."""
    return training_side(boosted_heldout_rows(ListingTables(spark, data_dir)))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of every categorical value among the training rows."""
    return index_categories(heldout_training_rows(spark, data_dir), CATEGORICAL)


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slot of every categorical value (none for the rarest) and the block widths."""
    return one_hot_layout(category_index(spark, data_dir))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values and one-hot width per categorical feature, plus the total width."""
    counts = category_counts(heldout_training_rows(spark, data_dir), CATEGORICAL)
    return reports.category_cardinality(counts, len(NUMERIC_WITH_VIEWS))


def feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse feature vector of every training row, as size, indices and values."""
    train = spread(heldout_training_rows(spark, data_dir)).persist()
    try:
        stages = fit_encoding(train, CATEGORICAL, NUMERIC_WITH_VIEWS)
        encoded = train
        for stage in stages:
            encoded = stage.transform(encoded)
        parts = vector_parts(encoded.select("file_name", "line_no", FEATURES))
        return materialize(parts.select("file_name", "line_no", "size", "indices", "values"))
    finally:
        train.unpersist()


def unseen_active_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of scorable active rows that the forest's training rows lack."""
    t = ListingTables(spark, data_dir)
    train = training_side(forest_rows(t))
    return reports.unseen_categories(t.active_clean(), train, CATEGORICAL)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far scorable active rows differ from the forest's training rows in each feature."""
    t = ListingTables(spark, data_dir)
    return drift.feature_drift(
        training_side(forest_rows(t)), t.active_clean(), CATEGORICAL, NUMERIC_WITH_VIEWS)
