"""From predictions to forecasts: whole days, sale dates, per-vehicle records and export text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_forecast.functions.dates import as_of_literal, format_date, predicted_date, whole_days
from listing_forecast.functions.export import export_key, export_payload


def with_as_of(df: DataFrame, as_of=None, name: str = "as_of_date") -> DataFrame:
    """Stamps every row with the run date (today when ``as_of`` is None, fixed at job start)."""
    return df.withColumn(name, as_of_literal(as_of))


def with_forecast(df: DataFrame, as_of=None, prediction: str = "prediction") -> DataFrame:
    """Adds ``as_of_date`` (date), ``predicted_days`` (int, truncated toward zero) and
    ``predicted_date`` (date): the run date plus the whole predicted days."""
    stamped = with_as_of(df, as_of)
    days = whole_days(F.col(prediction))
    return stamped.withColumns({
        "predicted_days": days,
        "predicted_date": predicted_date(F.col("as_of_date"), days),
    })


def group_records(
    df: DataFrame, key: str, fields: dict, order: list, name: str = "records"
) -> DataFrame:
    """One row per ``key`` with an array of records, one per input row (repeats kept).

    ``fields`` maps record field name to a column expression; records are sorted by the
    ``order`` expressions, then by the fields themselves, so the list is the same whatever the
    shuffle order. Collection runs as a partial aggregate before the shuffle.
    """
    sort_fields = {f"_o{i}": c for i, c in enumerate(order)}
    entry = F.struct(
        *[c.alias(n) for n, c in sort_fields.items()],
        *[c.alias(n) for n, c in fields.items()],
    )
    grouped = df.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    project = F.transform(
        "_entries", lambda e: F.struct(*[e[n].alias(n) for n in fields])
    )
    return grouped.select(key, project.alias(name))


def prediction_records(
    df: DataFrame, key: str, as_of=None, upper: bool = False, with_label: bool = False,
    label: str = "days", prediction: str = "prediction",
) -> DataFrame:
    """Per-vehicle export records ordered by whole predicted days (then the label).

    Fields are text: the id, ``days_infer`` (label as a double's text, only ``with_label``),
    ``predicted_days`` and ``predicted_date`` (``yyyy-MM-dd``). ``upper`` gives the upper-case
    names ``VEHICLE_ID``, ``PRED_DAYS`` and ``PREDICTED_DATE`` of the held-out document export.
    """
    fc = with_forecast(df, as_of, prediction)
    if upper:
        fields = {
            "VEHICLE_ID": F.col(key),
            "PRED_DAYS": F.col("predicted_days").cast("string"),
            "PREDICTED_DATE": format_date(F.col("predicted_date")),
        }
    else:
        fields = {"vehicle_id": F.col(key)}
        if with_label:
            fields["days_infer"] = F.col(label).cast("double").cast("string")
        fields["predicted_days"] = F.col("predicted_days").cast("string")
        fields["predicted_date"] = format_date(F.col("predicted_date"))
    order = [F.col("predicted_days")] + ([F.col(label)] if with_label else [])
    return group_records(fc, key, fields, order, name="prediction")


def key_value_rows(records: DataFrame, key: str, prefix: str, name: str = "prediction") -> DataFrame:
    """``key`` (quoted, prefixed id) and ``value`` (compact JSON of the records)."""
    return records.select(
        export_key(F.col(key), prefix).alias("key"),
        export_payload(F.col(name)).alias("value"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows with exact repeats removed."""
    return df.distinct()


def preview(df: DataFrame, n: int = 20, order_by: list = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n, not a full sort)."""
    ordered = df if not order_by else df.orderBy(*order_by)
    return ordered.limit(n)


def audit(scored: DataFrame, key: str, prefix: str) -> DataFrame:
    """``n_rows`` (repeats counted), ``n_vehicles`` (exact distinct ids) and ``n_keys`` (non-null
    keys of the per-vehicle export). One grouping by vehicle, then one global aggregate."""
    per_vehicle = scored.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_key", export_key(F.col(key), prefix)
    )
    return per_vehicle.agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.col(key)).alias("n_vehicles"),
        F.count(F.col("_key")).alias("n_keys"),
    )


def collect_predictions(
    df: DataFrame, key: str = "vehicle_id", label: str = "days", prediction: str = "prediction"
) -> DataFrame:
    """One row per vehicle with ``records``: ``(days, pred_days)`` per scored row, repeats
    kept, ordered by whole predicted days and then the label."""
    pred_days = whole_days(F.col(prediction))
    return group_records(
        df.withColumn("_pred_days", pred_days), key,
        {"days": F.col(label).cast("double"), "pred_days": F.col("_pred_days")},
        [F.col("_pred_days"), F.col(label)],
    )


def record_fields(df: DataFrame, as_of=None, label: str = "days",
                  prediction: str = "prediction") -> DataFrame:
    """Adds the printed fields of a held-out record: ``days_infer``, ``predicted_days`` and
    ``predicted_date`` as text."""
    fc = with_forecast(df, as_of, prediction)
    return fc.withColumns({
        "days_infer": F.col(label).cast("double").cast("string"),
        "predicted_days_text": F.col("predicted_days").cast("string"),
        "predicted_date_text": format_date(F.col("predicted_date")),
    })
