"""Labels from snapshots, feature drift, and trials of the models, on made-up listings."""

import os
from bisect import bisect_right

import pytest
from pyspark.errors import AnalysisException

from listing_forecast.constants import CATEGORICAL, NUMERIC_WITH_VIEWS
from listing_forecast.operators.drift import feature_drift
from listing_forecast.operators.models import  score
from listing_forecast.operators.ranking import running_totals
from listing_forecast.plans import sold, summaries
from listing_forecast.plans.jobs import history_rows

from helpers import HISTORY_HEADER, history_line

SNAPSHOT_HEADER = ",".join(f"c{i}" for i in range(28))


def snapshot_line(vid, days="12", make="20032O", price="9000"):
    fields = ["x"] * 28
    fields[0], fields[7], fields[8], fields[27] = vid, "501O", make, days
    fields[20], fields[21], fields[22], fields[23] = "4", price, "1000", "55"
    fields[9], fields[10], fields[11] = "30001O", "2014O", "40001O"
    return ",".join(fields)


def write_lines(spark, path, files, header):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate([header, *lines], 1)]
    spark.createDataFrame(rows, "file_name string, line_no int, value string").write.parquet(path)


def write_active(spark, path, ids):
    spark.createDataFrame(
        [(i, "s", "501O", 1000, 9000, 4, 10, 55, 9000, "20032O", "30001O", "2014O", "40001O") for i in ids],
        "vehicle_id string, seller_id string, dma_code string, mileage int, price int, photo_count int,"
        " vdp_views int, total_vehicles int, median_price int, make_id string, make_model_id string,"
        " model_year string, trim_id string",
    ).write.parquet(path)


def test_vehicles_that_left_are_labelled_once(spark, scratch_dir):
    snapshots, active = f"{scratch_dir}/snapshot_lines.parquet", f"{scratch_dir}/active_listings.parquet"
    write_lines(spark, snapshots, {
        "snapshot/2017-06-06/feed-000.csv": [
            snapshot_line("SOLD", "3"), snapshot_line("OPEN", "3"), snapshot_line("LATE", "179"),
            snapshot_line("PADDED", "3"), snapshot_line("MADE", "3"), "SHORT,line"],
        "snapshot/2017-06-07/feed-000.csv": [
            # The first of two rows on the last day counts; a padded id is the same vehicle.
            snapshot_line(" SOLD ", "4", price="n/a"), snapshot_line("SOLD", "5"),
            snapshot_line("LATE", "181"), snapshot_line("MADE", "4", make="99999O")],
    }, SNAPSHOT_HEADER)
    write_active(spark, active, ["OPEN", "OPEN", " PADDED "])
    history = f"{scratch_dir}/history"
    for _ in range(2):
        sold.add_sold_to_history(spark, snapshots, active, history)
    row, = spark.read.parquet(history).collect()
    assert tuple(row) == ("snapshot/2017-06-07/feed-000.csv", 2, "SOLD", "501O", "20032O", "30001O",
                          "2014O", "40001O", "55", 4.0, 1000.0, None, 4.0, None)
    with pytest.raises(AnalysisException):
        sold.add_sold_to_history(spark, snapshots, f"{scratch_dir}/none", f"{scratch_dir}/new")
    assert not os.path.exists(f"{scratch_dir}/new")
    assert sold.label_sold_from_snapshots(spark, scratch_dir).count() == 1


def test_sold_rows_join_an_existing_history(spark, scratch_dir):
    write_lines(spark, f"{scratch_dir}/lines", {"history/2017-01-02/feed-000.csv": [history_line("V1")]},
                HISTORY_HEADER)
    clean = history_rows(spark, f"{scratch_dir}/lines")
    clean.write.parquet(f"{scratch_dir}/history")
    write_lines(spark, f"{scratch_dir}/snap", {"snapshot/2017-06-06/f.csv": [snapshot_line("V2")]}, SNAPSHOT_HEADER)
    write_active(spark, f"{scratch_dir}/active", ["V3"])
    added = sold.add_sold_to_history(spark, f"{scratch_dir}/snap", f"{scratch_dir}/active", f"{scratch_dir}/history")
    assert dict(added.dtypes) == dict(clean.dtypes)
    assert sorted(r[0] for r in history_rows(spark, f"{scratch_dir}/history").select("vehicle_id").collect()) == ["V1", "V2"]


def brute_drift(base, other, number):
    if not base or not other:
        return None
    if number:
        base, other = sorted(x for x in base if x is not None), sorted(x for x in other if x is not None)
        return max(abs(bisect_right(base, x) / len(base) - bisect_right(other, x) / len(other))
                   for x in base + other)
    return sum(abs(base.count(x) / len(base) - other.count(x) / len(other)) for x in {*base, *other}) / 2


@pytest.mark.parametrize("other", [[("a", 1.0), ("", 5.0), (None, None), ("b", 2.0), ("a", 2.0)], []])
def test_drift_equals_brute_force(spark, other):
    base = [("a", 1.0), ("a", 1.0), ("B", 2.0), ("", 2.0), (None, 7.5), ("b", None), ("c", -3.0)]
    kind = "code string, number double"
    got = feature_drift(spark.createDataFrame(base, kind), spark.createDataFrame(other, kind), ["code"], ["number"])
    want = {c: brute_drift([r[i] for r in base], [r[i] for r in other], i == 1) for i, c in enumerate(("code", "number"))}
    assert {r["feature"]: r["drift"] for r in got.collect()} == pytest.approx(want)


def test_running_totals_cross_partitions(spark):
    rows = spark.range(1000).selectExpr("id % 3 as g", "id as x", "id % 7 as n").repartition(5)
    got = {(r["g"], r["x"]): r["n"] for r in running_totals(rows, "g", "x", ["n"]).collect()}
    assert got == {(x % 3, x): sum(y % 7 for y in range(x % 3, x + 1, 3)) for x in range(1000)}


def test_drift_report_covers_every_feature(spark, sf_small):
    got = {r["feature"]: r["drift"] for r in summaries.feature_drift_report(spark, sf_small).collect()}
    assert set(got) == {*CATEGORICAL, *NUMERIC_WITH_VIEWS}
    assert all(0 <= x <= 1 for x in got.values())


def quarters(spark, last_days):
    """Clean rows of three quarters; those of the last one have ``last_days`` on sale."""
    rows = []
    for day, days in (("2016-11-07", 10.0), ("2016-12-05", 20.0), ("2017-02-06", 30.0), ("2017-05-01", last_days)):
        rows += [(f"history/{day}/feed-000.csv", f"V{i}", "501O", f"2003{i % 2}O", "30001O", "2014O",
                  "40001O", days + i % 2, None if i == 0 else 1000.0, 9000.0, 4.0, 10.0) for i in range(8)]
    return spark.createDataFrame(
        rows, "file_name string, vehicle_id string, dma_code string, make_id string, make_model_id string,"
        " model_year string, trim_id string, days double, mileage double, price double,"
        " photo_count double, vdp_views double")
