"""The training presets: model settings, feature sets and the row sets they train on.

Row sets take clean history rows (see ``operators.cleaning.clean_history``) and add ``side``,
the stable per-vehicle hash split, so a vehicle is never on both sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_forecast.constants import (
    ACCEPTED_YEARS, CATEGORICAL, NUMERIC_NO_VIEWS, NUMERIC_WITH_VIEWS,
)
from listing_forecast.operators import cleaning
from listing_forecast.operators.features import with_hash_side
from listing_forecast.operators.models import BoostedSettings, FeatureSpec, ForestSettings

# Boosted trees with page views, evaluated on held-out vehicles.
BOOSTED_HELDOUT = BoostedSettings(max_iter=5, max_depth=3, step_size=0.001, min_instances_per_node=3)
# Boosted trees without page views, for scoring inventory that has none.
BOOSTED_ACTIVE = BoostedSettings(max_iter=5, max_depth=3, step_size=0.0001, min_instances_per_node=1)
# Random forest.
FOREST = ForestSettings(num_trees=3, max_depth=3, min_instances_per_node=1)

WITH_VIEWS = FeatureSpec(categorical=CATEGORICAL, numeric=NUMERIC_WITH_VIEWS)
NO_VIEWS = FeatureSpec(categorical=CATEGORICAL, numeric=NUMERIC_NO_VIEWS)


def heldout_rows(history: DataFrame) -> DataFrame:
    """Rows of the boosted held-out preset: missing numbers set to 0."""
    return with_hash_side(cleaning.fill_zero(history, NUMERIC_WITH_VIEWS))


def active_boosted_rows(history: DataFrame) -> DataFrame:
    """Rows of the boosted active preset: accepted model years, missing mileage, price and
    photos set to 0; page views are not used."""
    kept = cleaning.filter_allowed(history, "model_year", ACCEPTED_YEARS)
    return with_hash_side(cleaning.fill_zero(kept, NUMERIC_NO_VIEWS))


def forest_training_rows(history: DataFrame) -> DataFrame:
    """Rows of the forest preset: accepted model years, rows with a missing number dropped."""
    kept = cleaning.filter_allowed(history, "model_year", ACCEPTED_YEARS)
    return with_hash_side(cleaning.drop_incomplete(kept, NUMERIC_WITH_VIEWS))


def training_side(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("side") == "train")


def held_out_side(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("side") == "test")
