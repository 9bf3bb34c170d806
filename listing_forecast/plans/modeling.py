"""Model queries: fit, evaluate, inspect, save and load, and score with the presets.

Each query trains on the training side of its preset's hash split, so held-out rows are never
seen by the encoders or the trees. Outputs that a job writes (models, exports) go to fresh
folders under the session's checkpoint folder and are read back from there.
"""

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.constants import CATEGORICAL, NUMERIC_WITH_VIEWS
from listing_forecast.operators.evaluation import metrics
from listing_forecast.operators.forecasts import key_value_rows, prediction_records, with_forecast
from listing_forecast.operators.models import (
    feature_importance, fit_model, fit_single_split, load_model, save_model, score,
    staged_predictions, tree_nodes,
)
from listing_forecast.plans import jobs, presets
from listing_forecast.plans.tables import (
    ListingTables, boosted_heldout_rows, forest_rows, held_out_side, training_side,
)
from listing_forecast.functions.dates import format_date
from listing_forecast.functions.export import export_key as make_export_key
from listing_forecast.plans.views import query
from listing_forecast.sinks import write_key_values
from listing_forecast.session import fresh_path, materialize

# Run date used by the named queries: the inventory date of the listing feeds they read.
RUN_DATE = dt.date(2017, 6, 12)
# Prefix of the exported keys of the named queries, as in "demo::<vehicle_id>".
KEY_PREFIX = "demo"
ROW_KEYS = ["file_name", "line_no", "vehicle_id", "days"]


def _boosted(spark, data_dir):
    rows = boosted_heldout_rows(ListingTables(spark, data_dir))
    model = fit_model(training_side(rows), presets.WITH_VIEWS, presets.BOOSTED_HELDOUT)
    return model, rows


def _saved_boosted(spark, data_dir) -> str:
    path = fresh_path(spark, "boosted_heldout_model")
    save_model(_boosted(spark, data_dir)[0], path)
    return path


def _forest(spark, data_dir):
    rows = forest_rows(ListingTables(spark, data_dir))
    model = fit_model(training_side(rows), presets.WITH_VIEWS, presets.FOREST)
    return model, rows


def fit_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the boosted preset (5 trees, depth 3, step 0.001)."""
    model, rows = _boosted(spark, data_dir)
    return score(model, held_out_side(rows), keep=ROW_KEYS)


def fit_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the forest preset (3 trees, depth 3)."""
    model, rows = _forest(spark, data_dir)
    return score(model, held_out_side(rows), keep=ROW_KEYS)


def forecast_heldout_flat(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """On what date will each held-out listed vehicle sell? One flat row per listing row."""
    model, rows = _forest(spark, data_dir)
    scored = score(model, held_out_side(rows), keep=["vehicle_id"])
    return with_forecast(scored, as_of).select(
        "vehicle_id", "as_of_date", "predicted_days", "predicted_date"
    )


def boosting_iteration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE and MAE of the boosted model cut to its first 1..n trees."""
    model, rows = _boosted(spark, data_dir)
    n = len(model.stages[-1].trees)
    staged = staged_predictions(model, held_out_side(rows), keep=["days"])
    per_stage = staged.select(
        "days",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("n_trees"), F.col(f"pred_{i}").alias("p"))
            for i in range(1, n + 1)
        ])).alias("s"),
    ).select("days", "s.n_trees", "s.p")
    return metrics(per_stage, "days", "p", by="n_trees", columns=("rmse", "mae")).select(
        F.col("n_trees").cast("int"), "rmse", "mae"
    )


def residuals_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model's held-out error per market area, with the mean signed error."""
    model, rows = _boosted(spark, data_dir)
    scored = score(model, held_out_side(rows), keep=["dma_code", "days"])
    per_market = metrics(
        scored, by="dma_code", columns=("n_rows", "mean_label", "rmse", "mae", "bias")
    )
    return per_market.withColumnRenamed("mean_label", "mean_days")


def compare_boosted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test error of the boosted and forest presets fitted on one split."""
    rows = forest_rows(ListingTables(spark, data_dir)).persist()
    try:
        train = training_side(rows)
        settings = {"boosted": presets.BOOSTED_HELDOUT, "forest": presets.FOREST}
        parts = []
        for name, setting in settings.items():
            model = fit_model(train, presets.WITH_VIEWS, setting)
            scored = score(model, rows, keep=["days", "side"]).withColumn("model", F.lit(name))
            parts.append(scored)
        both = parts[0].unionByName(parts[1])
        result = metrics(both, by=["model", "side"], columns=("n_rows", "rmse", "mae", "mse", "r2"))
        return materialize(result)
    finally:
        rows.unpersist()


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions before saving the boosted model and after loading it back in a
    separate session."""
    model, rows = _boosted(spark, data_dir)
    path = fresh_path(spark, "boosted_model")
    save_model(model, path)
    loaded = load_model(path, spark.newSession())
    test = held_out_side(rows).select("file_name", "line_no", *CATEGORICAL, *NUMERIC_WITH_VIEWS)
    before = model.transform(test).withColumnRenamed("prediction", "before")
    both = loaded.transform(before.select("file_name", "line_no", *CATEGORICAL,
                                          *NUMERIC_WITH_VIEWS, "before"))
    return both.select("file_name", "line_no", "before", F.col("prediction").alias("after"))


def model_tree_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the saved boosted held-out model."""
    return tree_nodes(spark, _saved_boosted(spark, data_dir))


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives days on sale: each input column's share of the boosted model's split gain."""
    return feature_importance(spark, _saved_boosted(spark, data_dir))


def single_split_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-1 tree on 'market is 611O' for days; its leaves are the two group means."""
    clean = ListingTables(spark, data_dir).history_clean()
    flagged = clean.select(
        "days", F.coalesce(F.col("dma_code") == "611O", F.lit(False)).alias("hot")
    ).withColumn("hot_value", F.col("hot").cast("double"))
    tree = fit_single_split(flagged, "hot_value", "days")
    leaves = tree.transform(
        VectorAssembler(inputCols=["hot_value"], outputCol="features").transform(flagged)
    )
    return leaves.groupBy("hot").agg(
        F.count(F.lit(1)).alias("n_rows"), F.first("prediction").alias("prediction")
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of a model saved by the boosted active job on that job's held-out rows."""
    t = ListingTables(spark, data_dir)
    model_path = fresh_path(spark, "boosted_active_model")
    jobs.train_boosted_score_active(
        spark, t.path("history_lines"), t.path("active_listings"),
        fresh_path(spark, "active_documents"), model_path, as_of=RUN_DATE,
    )
    model = load_model(model_path)
    rows = presets.active_boosted_rows(jobs.history_rows(spark, t.path("history_lines")))
    scored = score(model, held_out_side(rows), keep=["days"])
    return metrics(scored, columns=("n_rows", "rmse", "mae", "mse", "r2"))


def batch_score_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scorable active row scored by the forest preset, with its training encodings."""
    t = ListingTables(spark, data_dir)
    model, _ = _forest(spark, data_dir)
    return score(model, t.active_clean(), keep=["vehicle_id"])


def predicted_sales_calendar(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Active listings per predicted sale date, for inventory planning."""
    fc = with_forecast(batch_score_active(spark, data_dir), as_of)
    return fc.groupBy(format_date(F.col("predicted_date")).alias("predicted_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("vehicle_id").alias("n_vehicles")
    )


def train_boosted_export_heldout(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The boosted held-out job; returns its written documents."""
    t = ListingTables(spark, data_dir)
    result = jobs.train_boosted_export_heldout(
        spark, t.path("history_lines"), fresh_path(spark, "heldout_documents"),
        fresh_path(spark, "boosted_heldout_model"), fresh_path(spark, "tree_dump"), as_of=as_of,
    )
    return result.outputs["documents"]


def train_boosted_score_active(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The boosted active job; returns its written documents."""
    t = ListingTables(spark, data_dir)
    out = fresh_path(spark, "active_documents")
    jobs.train_boosted_score_active(
        spark, t.path("history_lines"), t.path("active_listings"), out,
        fresh_path(spark, "boosted_active_model"), as_of=as_of,
    )
    return spark.read.schema(jobs.DOCUMENT_SCHEMA).json(out)


def train_forest_score_active(spark: SparkSession, data_dir: str, as_of=RUN_DATE,
                              prefix: str = KEY_PREFIX) -> DataFrame:
    """The forest job; returns its active key/value lines as key and value."""
    t = ListingTables(spark, data_dir)
    result = jobs.train_forest_score_active(
        spark, t.path("history_lines"), t.path("active_listings"),
        fresh_path(spark, "active_key_values"), fresh_path(spark, "heldout_key_values"),
        fresh_path(spark, "forest_model"), as_of=as_of, prefix=prefix,
    )
    return result.outputs["active"]


def heldout_key_value_export(spark: SparkSession, data_dir: str, as_of=RUN_DATE,
                             prefix: str = KEY_PREFIX) -> DataFrame:
    """Held-out forest predictions with their true days, one key/value line per vehicle."""
    model, rows = _forest(spark, data_dir)
    scored = score(model, held_out_side(rows), keep=["vehicle_id", "days"])
    records = prediction_records(scored, "vehicle_id", as_of, with_label=True)
    out = fresh_path(spark, "heldout_key_values")
    write_key_values(key_value_rows(records, "vehicle_id", prefix), out)
    return jobs.read_key_value_table(spark, out)


def export_key(spark: SparkSession, data_dir: str, prefix: str = KEY_PREFIX) -> DataFrame:
    """Quoted, prefixed export key of every distinct scorable active vehicle."""
    ids = ListingTables(spark, data_dir).active_clean().select("vehicle_id").distinct()
    return ids.select("vehicle_id", make_export_key(F.col("vehicle_id"), prefix).alias("key"))


def scored_vehicle_audit(spark: SparkSession, data_dir: str, prefix: str = KEY_PREFIX) -> DataFrame:
    """Rows, distinct vehicles and export keys of the scorable active listings."""
    from listing_forecast.operators.forecasts import audit
    return audit(ListingTables(spark, data_dir).active_clean(), "vehicle_id", prefix)


def score_active_saved_model(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Active inventory scored with the model the forest job saved, never refitted."""
    t = ListingTables(spark, data_dir)
    model_path = fresh_path(spark, "forest_model")
    save_model(_forest(spark, data_dir)[0], model_path)
    out = fresh_path(spark, "active_documents")
    return jobs.score_active_saved_model(
        spark, t.path("active_listings"), model_path, out, as_of=as_of
    ).outputs["documents"]


def score_snapshot_saved_model(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Daily snapshot rows scored with a saved boosted model trained without page views."""
    t = ListingTables(spark, data_dir)
    model_path = fresh_path(spark, "boosted_active_model")
    rows = presets.active_boosted_rows(jobs.history_rows(spark, t.path("history_lines")))
    save_model(fit_model(training_side(rows), presets.NO_VIEWS, presets.BOOSTED_ACTIVE), model_path)
    out = fresh_path(spark, "snapshot_forecast")
    return jobs.score_snapshot_saved_model(
        spark, t.path("snapshot_lines"), model_path, out, as_of=as_of
    ).outputs["flat"]


def sql_view_query(spark: SparkSession, data_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Parsed listings and held-out forecasts registered as views ``listings`` and
    ``forecasts`` and answered in SQL: per market area, listed rows and their mean days on sale,
    and forecast rows with their mean predicted days and first and last predicted dates.

    Each view is aggregated to one row per market before the join, so repeated lines never
    multiply each other and a large market is combined map-side first.
    """
    t = ListingTables(spark, data_dir)
    model, rows = _forest(spark, data_dir)
    forecasts = with_forecast(score(model, held_out_side(rows), keep=["dma_code"]), as_of)
    return query(
        spark,
        """
        WITH listed AS (
          SELECT dma_code, count(*) AS n_listed, avg(try_cast(days AS DOUBLE)) AS mean_days
          FROM listings GROUP BY dma_code
        ), predicted AS (
          SELECT dma_code, count(*) AS n_forecasts,
                 avg(predicted_days) AS mean_predicted_days,
                 min(predicted_date) AS first_predicted_date,
                 max(predicted_date) AS last_predicted_date
          FROM forecasts GROUP BY dma_code
        )
        SELECT l.dma_code, l.n_listed, l.mean_days, coalesce(p.n_forecasts, 0) AS n_forecasts,
               p.mean_predicted_days, p.first_predicted_date, p.last_predicted_date
        FROM listed l LEFT JOIN predicted p ON l.dma_code = p.dma_code
        """,
        listings=t.history_parsed(),
        forecasts=forecasts,
    )


__all__ = [name for name in dir() if not name.startswith("_")]
