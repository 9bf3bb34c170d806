"""End-to-end jobs: train, evaluate, score and export.

Each job reads its inputs first - a missing input or model raises before any output is
touched - and replaces its outputs and model on a re-run. Models are saved as whole pipelines
with their category encodings, so scoring jobs never refit anything on the rows they score.

* :func:`train_boosted_export_heldout` - boosted trees with page views, held-out documents.
* :func:`train_boosted_score_active`   - boosted trees without page views, active documents.
* :func:`train_forest_score_active`    - random forest, held-out and active key/value lines.
* :func:`train_and_score_text_feeds`   - boosted trees on delivered text files, snapshots scored.
* :func:`score_snapshot_saved_model`   - a daily snapshot scored with a saved model, flat lines.
* :func:`score_active_saved_model`     - active inventory scored with a saved model, documents.
"""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_forecast.constants import NUMERIC_NO_VIEWS, NUMERIC_WITH_VIEWS
from listing_forecast.functions.dates import format_date
from listing_forecast.operators import cleaning
from listing_forecast.operators.evaluation import metrics
from listing_forecast.operators.forecasts import (
    audit, key_value_rows, prediction_records, with_forecast,
)
from listing_forecast.operators.features import ONE_HOT
from listing_forecast.operators.models import (
    BoostedSettings, FeatureSpec, ForestSettings, check_columns, fit_model, load_model, required_columns,
    save_model, score, tree_nodes,
)
from listing_forecast.plans.ingest import ingest_text_files
from listing_forecast.plans.presets import (
    BOOSTED_ACTIVE, BOOSTED_HELDOUT, FOREST, NO_VIEWS, WITH_VIEWS, active_boosted_rows,
    forest_training_rows, held_out_side, heldout_rows, training_side,
)
from listing_forecast.sinks import write_documents, write_flat, write_key_values, write_table
from listing_forecast.sources import (
    HISTORY, SNAPSHOT, header_of, positional_columns, read_active, read_lines,
)

KEY = "vehicle_id"


@dataclass
class JobResult:
    """What a job wrote, as DataFrames over the written files, plus its reports."""
    outputs: dict = field(default_factory=dict)
    reports: dict = field(default_factory=dict)
    model_path: "str | None" = None


def history_rows(spark: SparkSession, history_path: str) -> DataFrame:
    """Clean history rows from ``history_path``: either a raw line table (``file_name, line_no,
    value``), which is parsed and validated here, or a clean table written earlier by the
    ingest job, which is read as it is (columnar, so each job reads only the columns it uses and
    raw lines are parsed once per feed). Raises when the input is missing."""
    return _clean_rows(spark, history_path, cleaning.clean_history)


def _clean_rows(spark: SparkSession, path: str, clean) -> DataFrame:
    stored = spark.read.parquet(path)
    if "value" in stored.columns:
        lines = read_lines(spark, path)
        return clean(lines, header_of(lines))
    return stored.drop("batch_id") if "batch_id" in stored.columns else stored


def active_rows(spark: SparkSession, active_path: str, model=None) -> DataFrame:
    """Scorable active rows. With a model, only the numbers it uses must be present."""
    raw = read_active(spark, active_path)
    typed = cleaning.active_typed(raw, positional_columns(raw))
    required = cleaning.REQUIRED_ACTIVE
    if model is not None:
        used = set(required_columns(model))
        required = tuple(
            c for c in required if c not in NUMERIC_WITH_VIEWS or c in used
        )
    return cleaning.clean_active(typed, required)


def _features(spec: FeatureSpec, encoding: str) -> FeatureSpec:
    return replace(spec, encoding=encoding)


def train_boosted_export_heldout(
    spark: SparkSession, history_path: str, output_path: str, model_path: str,
    tree_dump_path: "str | None" = None, as_of=None, settings: BoostedSettings = BOOSTED_HELDOUT,
    encoding: str = ONE_HOT,
) -> JobResult:
    """Boosted trees on the training side of the hash split; one JSON document per held-out
    vehicle with ``VEHICLE_ID``, ``PRED_DAYS`` and ``PREDICTED_DATE`` records. ``encoding``
    chooses one-hot slots (the default) or indexed codes."""
    rows = heldout_rows(history_rows(spark, history_path))
    model = fit_model(training_side(rows), _features(WITH_VIEWS, encoding), settings)
    save_model(model, model_path)
    scored = score(model, held_out_side(rows), keep=[KEY, "days"]).persist()
    try:
        write_documents(prediction_records(scored, KEY, as_of, upper=True), output_path)
        report = metrics(scored, columns=("n_rows", "rmse", "mae", "r2", "mse"))
        report_rows = report.collect()
    finally:
        scored.unpersist()
    if tree_dump_path:
        write_table(tree_nodes(spark, model_path), tree_dump_path)
    result = JobResult(model_path=model_path)
    result.outputs["documents"] = spark.read.schema(HELDOUT_DOCUMENT_SCHEMA).json(output_path)
    result.reports["test_metrics"] = spark.createDataFrame(report_rows, report.schema)
    return result


def train_boosted_score_active(
    spark: SparkSession, history_path: str, active_path: str, output_path: str, model_path: str,
    as_of=None, settings: BoostedSettings = BOOSTED_ACTIVE, encoding: str = ONE_HOT,
) -> JobResult:
    """Boosted trees without page views; one JSON document per active vehicle."""
    history = history_rows(spark, history_path)
    read_active(spark, active_path)
    model, report = _train_without_views(history, model_path, settings, encoding)
    active = active_rows(spark, active_path, model)
    scored = score(model, active, keep=[KEY])
    write_documents(prediction_records(scored, KEY, as_of), output_path)
    result = JobResult(model_path=model_path)
    result.outputs["documents"] = spark.read.schema(DOCUMENT_SCHEMA).json(output_path)
    result.reports["test_metrics"] = report
    return result


def _train_without_views(history: DataFrame, model_path: str, settings, encoding: str) -> tuple:
    """Fits boosted trees without page views on clean history and saves them; returns the model
    and its held-out metrics."""
    rows = active_boosted_rows(history)
    model = fit_model(training_side(rows), _features(NO_VIEWS, encoding), settings)
    save_model(model, model_path)
    report = metrics(score(model, held_out_side(rows), keep=[KEY, "days"]),
                     columns=("n_rows", "rmse", "mae"))
    return model, history.sparkSession.createDataFrame(report.collect(), report.schema)


def train_and_score_text_feeds(
    spark: SparkSession, history_folder: str, snapshot_folder: str, tables_path: str,
    model_path: str, output_path: str, as_of=None, settings: BoostedSettings = BOOSTED_ACTIVE,
    encoding: str = ONE_HOT,
) -> JobResult:
    """From delivered text files to forecasts: boosted trees without page views trained on a
    folder of history files, and one flat JSON line per clean row of a folder of snapshot files.

    The clean rows and the rejected lines of both feeds are kept as tables under ``tables_path``:
    ``history``, ``history_rejected``, ``snapshot`` and ``snapshot_rejected``.
    """
    for folder in (history_folder, snapshot_folder):
        spark.read.text(folder)  # raises if it is missing
    history = ingest_text_files(
        spark, history_folder, f"{tables_path}/history", f"{tables_path}/history_rejected", HISTORY)
    ingest_text_files(
        spark, snapshot_folder, f"{tables_path}/snapshot", f"{tables_path}/snapshot_rejected",
        SNAPSHOT)
    _, report = _train_without_views(history, model_path, settings, encoding)
    result = score_snapshot_saved_model(
        spark, f"{tables_path}/snapshot", model_path, output_path, as_of)
    result.reports["test_metrics"] = report
    return result


def train_forest_score_active(
    spark: SparkSession, history_path: str, active_path: str, output_path: str,
    heldout_output_path: str, model_path: str, prefix: str, as_of=None,
    settings: ForestSettings = FOREST, encoding: str = ONE_HOT,
) -> JobResult:
    """Random forest; held-out and active key/value exports, train and test metrics and an
    audit of the scored active vehicles."""
    history = history_rows(spark, history_path)
    read_active(spark, active_path)
    rows = forest_training_rows(history)
    model = fit_model(training_side(rows), _features(WITH_VIEWS, encoding), settings)
    save_model(model, model_path)

    scored_rows = score(model, rows, keep=[KEY, "days", "side"]).persist()
    try:
        report = metrics(scored_rows, by="side", columns=("n_rows", "rmse", "mae", "r2", "mse"))
        report_rows = report.collect()
        heldout = prediction_records(
            held_out_side(scored_rows), KEY, as_of, with_label=True
        )
        write_key_values(key_value_rows(heldout, KEY, prefix), heldout_output_path)
    finally:
        scored_rows.unpersist()

    active = score(model, active_rows(spark, active_path, model), keep=[KEY]).persist()
    try:
        records = prediction_records(active, KEY, as_of)
        write_key_values(key_value_rows(records, KEY, prefix), output_path)
        audit_rows = audit(active, KEY, prefix).collect()
    finally:
        active.unpersist()

    result = JobResult(model_path=model_path)
    result.outputs["active"] = read_key_value_table(spark, output_path)
    result.outputs["heldout"] = read_key_value_table(spark, heldout_output_path)
    result.reports["metrics"] = spark.createDataFrame(report_rows, report.schema)
    result.reports["audit"] = spark.createDataFrame(
        audit_rows, "n_rows bigint, n_vehicles bigint, n_keys bigint"
    )
    return result


def read_key_value_table(spark: SparkSession, path: str) -> DataFrame:
    """Key/value text lines read back as ``key`` and ``value`` (split at the first tab)."""
    lines = spark.read.text(path)
    return lines.select(
        F.substring_index("value", "\t", 1).alias("key"),
        F.expr("substr(value, instr(value, '\t') + 1)").alias("value"),
    )


def snapshot_scoring_rows(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Clean snapshot rows (from a line table or an ingested clean table) with missing
    mileage, price or photo count set to 0."""
    clean = _clean_rows(spark, snapshot_path, cleaning.clean_snapshot)
    return cleaning.fill_zero(clean, NUMERIC_NO_VIEWS)


def flat_forecast(scored: DataFrame, as_of=None) -> DataFrame:
    """``vehicle_id, current_date, pred_days, predicted_date`` with dates as text."""
    fc = with_forecast(scored, as_of)
    return fc.select(
        KEY,
        format_date(F.col("as_of_date")).alias("current_date"),
        F.col("predicted_days").alias("pred_days"),
        format_date(F.col("predicted_date")).alias("predicted_date"),
    )


def score_snapshot_saved_model(
    spark: SparkSession, snapshot_path: str, model_path: str, output_path: str, as_of=None,
    single_file: bool = False,
) -> JobResult:
    """A daily snapshot scored with a saved model, one flat JSON line per snapshot row.

    The model's required columns are checked before anything is scored or written; a model
    that needs page views, which snapshots lack, fails with an error naming the column.
    """
    rows = snapshot_scoring_rows(spark, snapshot_path)
    model = load_model(model_path)
    check_columns(model, rows)
    flat = flat_forecast(score(model, rows, keep=[KEY]), as_of)
    write_flat(flat, output_path, single_file)
    result = JobResult(model_path=model_path)
    result.outputs["flat"] = spark.read.schema(
        "vehicle_id string, current_date string, pred_days int, predicted_date string"
    ).json(output_path)
    return result


def score_active_saved_model(
    spark: SparkSession, active_path: str, model_path: str, output_path: str, as_of=None,
) -> JobResult:
    """Active inventory scored with a saved boosted or forest model; one JSON document per
    vehicle with its records ordered by whole predicted days."""
    read_active(spark, active_path)
    model = load_model(model_path)
    rows = active_rows(spark, active_path, model)
    check_columns(model, rows)
    scored = score(model, rows, keep=[KEY])
    write_documents(prediction_records(scored, KEY, as_of), output_path)
    result = JobResult(model_path=model_path)
    result.outputs["documents"] = spark.read.schema(DOCUMENT_SCHEMA).json(output_path)
    return result


DOCUMENT_SCHEMA = (
    "vehicle_id string, prediction array<struct<vehicle_id:string,predicted_days:string,"
    "predicted_date:string>>"
)
HELDOUT_DOCUMENT_SCHEMA = (
    "vehicle_id string, prediction array<struct<VEHICLE_ID:string,PRED_DAYS:string,"
    "PREDICTED_DATE:string>>"
)

__all__ = [
    "train_boosted_export_heldout", "train_boosted_score_active", "train_forest_score_active",
    "train_and_score_text_feeds",
    "score_snapshot_saved_model", "score_active_saved_model", "JobResult",
]
