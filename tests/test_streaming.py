from pyspark.sql import functions as F

from listing_forecast.operators import cleaning
from listing_forecast.operators.reports import days_on_sale_by_market
from listing_forecast.sources import header_of
from listing_forecast.streaming import ingest_stream, market_summary_stream, summarize

from helpers import HISTORY_HEADER, history_line, line_table, normalized


def _files(spark):
    """Three made-up weekly feed files; each starts with the header, and the second repeats a
    vehicle of the first and carries a short line."""
    lines = []
    for week, names in enumerate([["A1", "A2", "A3"], ["A1", "B1", "B2"], ["C1", "C2", "C3"]]):
        name = f"history/2017-01-0{week + 1}/feed-000.csv"
        lines.append((name, HISTORY_HEADER))
        for i, vid in enumerate(names):
            lines.append((name, history_line(vid, dma=["611O", "501O"][i % 2], days=str(10 + week * 7 + i))))
        if week == 1:
            lines.append((name, "broken,line"))
    return line_table(spark, lines)


def _run_in_two_waves(spark, lines, landing, start):
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    for wave in (names[:1], names[1:]):
        lines.where(F.col("file_name").isin(wave)).write.mode("append").parquet(landing)
        started = start()
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()
            assert q.exception() is None


def test_stream_ingest_equals_batch_ingest_after_restart(spark, scratch_dir):
    lines = _files(spark)
    landing = f"{scratch_dir}/landing"
    _run_in_two_waves(spark, lines, landing, lambda: ingest_stream(
        spark, landing, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine",
        f"{scratch_dir}/checkpoint", files_per_trigger=1,
    ))
    streamed = spark.read.parquet(f"{scratch_dir}/clean").drop("batch_id")
    batch = cleaning.clean_history(lines, header_of(lines))
    assert normalized(streamed.collect()) == normalized(batch.collect())
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert [(r["value"], r["rule"]) for r in quarantine] == [("broken,line", "short_line")]


def test_stream_summary_equals_batch_summary_after_restart(spark, scratch_dir):
    lines = _files(spark)
    landing = f"{scratch_dir}/landing"
    _run_in_two_waves(spark, lines, landing, lambda: market_summary_stream(
        spark, landing, f"{scratch_dir}/state", f"{scratch_dir}/checkpoint", files_per_trigger=1,
    ))
    streamed = summarize(spark, f"{scratch_dir}/state")
    batch = days_on_sale_by_market(cleaning.clean_history(lines, header_of(lines)))
    assert normalized(streamed.collect()) == normalized(batch.collect())


def _snapshot_line(vid, day, dma="611O", price="12000", mileage="40000", days="12"):
    """A made-up snapshot line with the 28 positional fields."""
    fields = [""] * 28
    fields[0], fields[1], fields[2] = vid, "S1", f"2017-06-0{day}"
    fields[7], fields[8], fields[9], fields[10], fields[11] = dma, "20032O", "30001O", "2014O", "40001O"
    fields[20], fields[21], fields[22], fields[23], fields[27] = "10", price, mileage, "50", days
    return ",".join(fields)


def test_stream_scoring_equals_batch_scoring(spark, scratch_dir):
    import datetime as dt

    from listing_forecast.operators.models import BoostedSettings, FeatureSpec, fit_model, save_model
    from listing_forecast.constants import NUMERIC_NO_VIEWS
    from listing_forecast.plans import jobs
    from listing_forecast.streaming import score_snapshot_stream

    header = ",".join(f"c{i}" for i in range(28))
    lines = []
    for day in (6, 7, 8):
        name = f"snapshot/2017-06-0{day}/feed-000.csv"
        lines.append((name, header))
        for i in range(6):
            lines.append((name, _snapshot_line(f"A{i}", day, dma=["611O", "501O"][i % 2],
                                               price=str(9000 + 700 * i), days=str(day + i))))
        lines.append((name, _snapshot_line("A9", day, days="400")))
    table = line_table(spark, lines)
    train = spark.createDataFrame(
        [(["611O", "501O"][i % 2], "20032O", "30001O", "2014O", "40001O", float(i * 900),
          float(8000 + 300 * i), 10.0, float(5 + i)) for i in range(60)],
        "dma_code string, make_id string, make_model_id string, model_year string, "
        "trim_id string, mileage double, price double, photo_count double, days double",
    )
    model_path = f"{scratch_dir}/model"
    save_model(fit_model(train, FeatureSpec(numeric=NUMERIC_NO_VIEWS), BoostedSettings(max_iter=2, max_depth=2)), model_path)
    as_of = dt.date(2017, 6, 12)

    landing = f"{scratch_dir}/landing"
    _run_in_two_waves(spark, table, landing, lambda: score_snapshot_stream(
        spark, landing, model_path, f"{scratch_dir}/forecast", f"{scratch_dir}/quarantine",
        f"{scratch_dir}/checkpoint", as_of=as_of, files_per_trigger=1,
    ))
    streamed = spark.read.parquet(f"{scratch_dir}/forecast").drop("batch_id")
    table.write.parquet(f"{scratch_dir}/lines")
    batch = jobs.score_snapshot_saved_model(
        spark, f"{scratch_dir}/lines", model_path, f"{scratch_dir}/flat", as_of=as_of
    ).outputs["flat"]
    assert streamed.count() == 18
    assert normalized(streamed.collect()) == normalized(batch.collect())
    rules = {r["rule"] for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()}
    assert rules == {"days_invalid"}


def test_a_replayed_batch_replaces_its_own_output(spark, scratch_dir):
    from listing_forecast.streaming.files import _write_batch

    path = f"{scratch_dir}/out"
    first = spark.createDataFrame([("a",), ("b",)], "v string")
    _write_batch(first, path, 0)
    _write_batch(spark.createDataFrame([("c",)], "v string"), path, 1)
    _write_batch(first, path, 0)  # the same batch written again after a failure
    rows = sorted((r["v"], r["batch_id"]) for r in spark.read.parquet(path).collect())
    assert rows == [("a", 0), ("b", 0), ("c", 1)]
