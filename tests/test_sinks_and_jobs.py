import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from listing_forecast.plans import jobs
from listing_forecast.sinks import read_key_values, write_key_values, write_flat
from listing_forecast.sources import table_path

AS_OF = dt.date(2017, 6, 12)


def test_key_values_are_written_verbatim(spark, scratch_dir):
    df = spark.createDataFrame([('"p::V1"', '{"prediction":[{"a":"b,c"}]}')], "key string, value string")
    path = f"{scratch_dir}/kv"
    write_key_values(df, path)
    lines = [r["line"] for r in read_key_values(spark, path).collect()]
    assert lines == ['"p::V1"\t{"prediction":[{"a":"b,c"}]}']


def test_flat_single_file_and_overwrite(spark, scratch_dir):
    df = spark.range(50).selectExpr("cast(id as string) as vehicle_id")
    path = f"{scratch_dir}/flat"
    write_flat(df, path, single_file=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    write_flat(df.limit(5), path, single_file=True)
    assert spark.read.json(path).count() == 5


def test_boosted_heldout_job_writes_model_documents_and_dump(spark, sf_small, scratch_dir):
    out, model, dump = f"{scratch_dir}/docs", f"{scratch_dir}/model", f"{scratch_dir}/dump"
    result = jobs.train_boosted_export_heldout(
        spark, table_path(sf_small, "history_lines"), out, model, dump, as_of=AS_OF
    )
    docs = spark.read.schema(jobs.HELDOUT_DOCUMENT_SCHEMA).json(out)
    assert docs.count() == docs.select("vehicle_id").distinct().count() > 0
    rec = docs.first()["prediction"][0]
    assert rec["PREDICTED_DATE"] == (AS_OF + dt.timedelta(days=int(rec["PRED_DAYS"]))).isoformat()
    assert spark.read.parquet(dump).count() > 0
    m = result.reports["test_metrics"].first()
    assert m["r2"] > 0 and m["mae"] <= m["rmse"]


def test_snapshot_scoring_rejects_a_model_with_page_views(spark, sf_small, scratch_dir):
    model = f"{scratch_dir}/model"
    jobs.train_boosted_export_heldout(
        spark, table_path(sf_small, "history_lines"), f"{scratch_dir}/docs", model, as_of=AS_OF
    )
    out = f"{scratch_dir}/flat"
    with pytest.raises(ValueError, match="vdp_views"):
        jobs.score_snapshot_saved_model(spark, table_path(sf_small, "snapshot_lines"), model, out)
    assert not os.path.exists(out)


def test_active_job_scores_only_active_rows_and_saved_model_agrees(spark, sf_small, scratch_dir):
    out, model = f"{scratch_dir}/docs", f"{scratch_dir}/model"
    jobs.train_boosted_score_active(
        spark, table_path(sf_small, "history_lines"), table_path(sf_small, "active_listings"),
        out, model, as_of=AS_OF,
    )
    first = spark.read.schema(jobs.DOCUMENT_SCHEMA).json(out)
    history_ids = {r[0] for r in jobs.history_rows(spark, table_path(sf_small, "history_lines"))
                   .select("vehicle_id").distinct().collect()}
    active_ids = {r["vehicle_id"] for r in first.collect()}
    assert active_ids and not active_ids & history_ids
    again = jobs.score_active_saved_model(
        spark, table_path(sf_small, "active_listings"), model, f"{scratch_dir}/again", as_of=AS_OF
    ).outputs["documents"]
    a = {r["vehicle_id"]: [x.asDict() for x in r["prediction"]] for r in first.collect()}
    b = {r["vehicle_id"]: [x.asDict() for x in r["prediction"]] for r in again.collect()}
    assert a == b
    flat = jobs.score_snapshot_saved_model(
        spark, table_path(sf_small, "snapshot_lines"), model, f"{scratch_dir}/flat", as_of=AS_OF,
        single_file=True,
    ).outputs["flat"]
    assert flat.count() > 0


def test_missing_input_raises_and_leaves_earlier_output(spark, sf_small, scratch_dir):
    out = f"{scratch_dir}/kv"
    heldout = f"{scratch_dir}/heldout"
    jobs.train_forest_score_active(
        spark, table_path(sf_small, "history_lines"), table_path(sf_small, "active_listings"),
        out, heldout, f"{scratch_dir}/model", as_of=AS_OF, prefix="demo",
    )
    before = sorted(os.listdir(out))
    with pytest.raises(AnalysisException):
        jobs.train_forest_score_active(
            spark, f"{scratch_dir}/no_such_table", table_path(sf_small, "active_listings"),
            out, heldout, f"{scratch_dir}/model", as_of=AS_OF, prefix="demo",
        )
    assert sorted(os.listdir(out)) == before


def test_ingest_quarantines_or_rejects_short_lines(spark, scratch_dir):
    from listing_forecast.plans.ingest import ingest_lines
    from helpers import HISTORY_HEADER, history_line, line_table

    path = f"{scratch_dir}/lines"
    line_table(spark, [HISTORY_HEADER, history_line("V1"), "V2,x,501O", history_line("V3", days="0")]).write.parquet(path)
    clean = ingest_lines(spark, path, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    assert [r["vehicle_id"] for r in clean.collect()] == ["V1"]
    rules = sorted((r["line_no"], r["rule"]) for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect())
    assert rules == [(3, "short_line"), (4, "days_invalid")]
    with pytest.raises(ValueError, match="line 3"):
        ingest_lines(spark, path, f"{scratch_dir}/clean2", f"{scratch_dir}/q2", on_short="error")
    assert not os.path.exists(f"{scratch_dir}/clean2")


def test_jobs_accept_an_ingested_clean_table(spark, sf_small, scratch_dir):
    from listing_forecast.plans.ingest import ingest_lines

    clean_path = f"{scratch_dir}/clean"
    ingest_lines(spark, table_path(sf_small, "history_lines"), clean_path, f"{scratch_dir}/q")
    from_raw = jobs.history_rows(spark, table_path(sf_small, "history_lines"))
    from_clean = jobs.history_rows(spark, clean_path)
    assert from_clean.columns == from_raw.columns
    assert from_clean.exceptAll(from_raw).count() == 0 and from_raw.exceptAll(from_clean).count() == 0


def test_forest_job_with_indexed_codes(spark, sf_small, scratch_dir):
    result = jobs.train_forest_score_active(
        spark, table_path(sf_small, "history_lines"), table_path(sf_small, "active_listings"),
        f"{scratch_dir}/kv", f"{scratch_dir}/heldout", f"{scratch_dir}/model", as_of=AS_OF,
        prefix="demo", encoding="indexed",
    )
    audit = result.reports["audit"].first()
    assert result.outputs["active"].count() == audit["n_keys"] == audit["n_vehicles"]


def test_active_rows_needed_depend_on_the_model(spark, scratch_dir):
    from listing_forecast.constants import NUMERIC_NO_VIEWS
    from listing_forecast.operators.models import BoostedSettings, FeatureSpec, fit_model, save_model

    # Made-up inventory: A2 has no page views, A3 has no price.
    schema = ("vehicle_id string, seller_id string, dma_code string, mileage int, price int, "
              "photo_count int, vdp_views int, total_vehicles int, median_price int, "
              "make_id string, make_model_id string, model_year string, trim_id string")
    active = [
        ("A1", "S", "611O", 1000, 9000, 3, 4, 5, 7, "20032O", "30001O", "2014O", "40001O"),
        ("A2", "S", "611O", 1000, 9500, 3, None, 5, 7, "20032O", "30001O", "2014O", "40001O"),
        ("A3", "S", "501O", 1000, None, 3, 4, 5, 7, "20032O", "30001O", "2014O", "40001O"),
    ]
    active_path = f"{scratch_dir}/active"
    spark.createDataFrame(active, schema).write.parquet(active_path)
    train = spark.createDataFrame(
        [(["611O", "501O"][i % 2], "20032O", "30001O", "2014O", "40001O", float(i * 100),
          float(8000 + 50 * i), 3.0, float(i % 7), float(10 + i % 40)) for i in range(80)],
        "dma_code string, make_id string, make_model_id string, model_year string, "
        "trim_id string, mileage double, price double, photo_count double, vdp_views double, "
        "days double",
    )
    no_views = f"{scratch_dir}/no_views"
    with_views = f"{scratch_dir}/with_views"
    save_model(fit_model(train, FeatureSpec(numeric=NUMERIC_NO_VIEWS), BoostedSettings(max_iter=2, max_depth=2)), no_views)
    save_model(fit_model(train, FeatureSpec(), BoostedSettings(max_iter=2, max_depth=2)), with_views)
    a = jobs.score_active_saved_model(spark, active_path, no_views, f"{scratch_dir}/a", as_of=AS_OF)
    b = jobs.score_active_saved_model(spark, active_path, with_views, f"{scratch_dir}/b", as_of=AS_OF)
    assert sorted(r["vehicle_id"] for r in a.outputs["documents"].collect()) == ["A1", "A2"]
    assert sorted(r["vehicle_id"] for r in b.outputs["documents"].collect()) == ["A1"]


def test_ingest_missing_input_leaves_earlier_tables(spark, sf_small, scratch_dir):
    from listing_forecast.plans.ingest import ingest_lines

    clean, quarantine = f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
    first = ingest_lines(spark, table_path(sf_small, "history_lines"), clean, quarantine).count()
    before = sorted(os.listdir(clean))
    with pytest.raises(AnalysisException):
        ingest_lines(spark, f"{scratch_dir}/missing", clean, quarantine)
    assert sorted(os.listdir(clean)) == before
    assert spark.read.parquet(clean).count() == first
