import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from listing_forecast.functions import hash_side, predicted_date, whole_days
from listing_forecast.operators.forecasts import (
    audit, collect_predictions, key_value_rows, prediction_records,
)
from listing_forecast.operators.ranking import global_positions, position_within


def test_whole_days_truncates_toward_zero(spark):
    df = spark.createDataFrame([(12.9,), (-0.9,), (180.0,), (None,)], "p double")
    assert [r[0] for r in df.select(whole_days(F.col("p"))).collect()] == [12, 0, 180, None]


def test_predicted_date_ignores_time_zones(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([(dt.date(2017, 11, 1), 10)], "d date, n int")
        assert df.select(predicted_date(F.col("d"), F.col("n"))).first()[0] == dt.date(2017, 11, 11)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_records_are_ordered_by_whole_days(spark):
    df = spark.createDataFrame(
        [("V1", 1.0, 100.2), ("V1", 2.0, 20.5), ("V1", 3.0, 20.9)],
        "vehicle_id string, days double, prediction double",
    )
    records = prediction_records(df, "vehicle_id", dt.date(2017, 6, 12))
    days = [r["predicted_days"] for r in records.first()["prediction"]]
    assert days == ["20", "20", "100"]
    upper = prediction_records(df, "vehicle_id", dt.date(2017, 6, 12), upper=True).first()
    assert upper["prediction"][0].asDict() == {
        "VEHICLE_ID": "V1", "PRED_DAYS": "20", "PREDICTED_DATE": "2017-07-02",
    }
    collected = collect_predictions(df).first()["records"]
    assert [(r["days"], r["pred_days"]) for r in collected] == [(2.0, 20), (3.0, 20), (1.0, 100)]


def test_hash_side_is_stable_and_about_seventy_percent(spark):
    ids = spark.range(20000).select(F.concat(F.lit("V"), F.col("id").cast("string")).alias("v"))
    sides = ids.select("v", hash_side(F.col("v")).alias("side"))
    share = sides.where("side = 'train'").count() / 20000
    assert 0.68 < share < 0.72
    again = ids.repartition(7).select("v", hash_side(F.col("v")).alias("side"))
    assert sides.exceptAll(again).count() == 0


def test_audit_counts_rows_vehicles_and_keys(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",)], "vehicle_id string")
    row = audit(df, "vehicle_id", "demo").first()
    assert (row["n_rows"], row["n_vehicles"], row["n_keys"]) == (3, 2, 2)


def test_global_positions_match_a_sort(spark):
    values = [f"{i % 997:04d}-{i}" for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(5)
    placed = global_positions(df, [F.col("v").asc()])
    got = sorted((r["position"], r["v"]) for r in placed.collect())
    assert got == list(enumerate(sorted(values)))


def test_position_within_groups(spark):
    rows = [("c", "b", 1), ("c", "a", 1), ("c", "c", 2), ("d", "z", 5)]
    df = spark.createDataFrame(rows, "column string, value string, n long")
    ranked = position_within(df, "column", [F.col("n").desc(), F.col("value").asc()], "index")
    got = {(r["column"], r["value"]): r["index"] for r in ranked.collect()}
    assert got == {("c", "c"): 0, ("c", "a"): 1, ("c", "b"): 2, ("d", "z"): 0}


def test_json_payload_is_compact(spark):
    df = spark.createDataFrame([("V1", 30.0, 12.9)], "vehicle_id string, days double, prediction double")
    records = prediction_records(df, "vehicle_id", dt.date(2017, 6, 12))
    value = key_value_rows(records, "vehicle_id", "p").first()["value"]
    assert " " not in value
    assert json.loads(value) == {"prediction": [
        {"vehicle_id": "V1", "predicted_days": "12", "predicted_date": "2017-06-24"}
    ]}
