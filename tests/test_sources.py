import os

from listing_forecast.sources import (
    ACTIVE, HISTORY, drop_header, header_of, parse_lines, read_active, read_line_files,
    select_positions,
)

from helpers import HISTORY_HEADER, history_line


def test_raw_text_files_become_a_line_table(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "feeds")
    os.makedirs(folder)
    first = [HISTORY_HEADER, history_line("V1"), "", history_line("V2") + "\r"]
    second = [HISTORY_HEADER, history_line("V3")]
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        fh.write("\n".join(first) + "\n\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as fh:
        fh.write("\n".join(second))
    lines = read_line_files(spark, folder)
    rows = sorted((os.path.basename(r["file_name"]), r["line_no"], r["value"]) for r in lines.collect())
    assert rows == [("a.csv", i + 1, v.rstrip("\r")) for i, v in enumerate(first + [""])] + [
        ("b.csv", i + 1, v) for i, v in enumerate(second)
    ]
    header = header_of(lines)
    assert header == HISTORY_HEADER
    assert drop_header(lines, header).count() == len(rows) - 2
    parsed = {r["vehicle_id"]: r for r in parse_lines(lines, HISTORY, header).collect()}
    assert sorted(parsed) == ["V1", "V2", "V3"]
    assert parsed["V2"]["trim_id"] == "40001O"


def test_line_numbers_of_files_read_in_parts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "feeds", "2017")
    os.makedirs(folder)
    texts = {"a.csv": [f"a{i}," + "x" * (i % 37) for i in range(3000)], "b.csv": ["b0", "", "b2"]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_line_files(spark, os.path.dirname(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["value"]) for r in rows)
    assert got == [(n, i + 1, v) for n, lines in texts.items() for i, v in enumerate(lines)]


def test_active_union_of_schemas_and_positions(spark, scratch_dir):
    base = "vehicle_id string, seller_id string, dma_code string, mileage int, price int, " \
           "photo_count int, vdp_views int, total_vehicles int, median_price int, make_id string, " \
           "make_model_id string, model_year string, trim_id string"
    a = spark.createDataFrame([("A1", "S", "501O", 10, 20, 3, None, 5, 7, "20032O", "30001O", "2014O", "40001O")], base)
    b = spark.createDataFrame(
        [("A2", "S", "502O", 11, None, 4, 9, 6, 8, "20068O", "30002O", "2015O", "40002O", "x")],
        base + ", extra string",
    )
    path = os.path.join(scratch_dir, "active")
    a.write.parquet(os.path.join(path, "part=1"))
    b.write.parquet(os.path.join(path, "part=2"))
    raw = read_active(spark, path)
    assert "extra" in raw.columns and raw.count() == 2
    text = {r["vehicle_id"]: r for r in select_positions(raw, ACTIVE).collect()}
    assert text["A1"]["mileage"] == "10" and text["A1"]["vdp_views"] is None
    assert text["A2"]["price"] is None and text["A2"]["trim_id"] == "40002O"


def test_null_codes_in_active_rows_are_dropped_not_errors(spark, scratch_dir):
    from listing_forecast.operators.cleaning import active_typed, clean_active
    from listing_forecast.sources import positional_columns

    # Made-up inventory rows: one complete, one without a make code, one with an empty trim.
    schema = ("vehicle_id string, seller_id string, dma_code string, mileage int, price int, "
              "photo_count int, vdp_views int, total_vehicles int, median_price int, "
              "make_id string, make_model_id string, model_year string, trim_id string")
    rows = [
        ("A1", "S", "501O", 10, 20, 3, 4, 5, 7, "20032O", "30001O", "2014O", "40001O"),
        ("A2", "S", "501O", 10, 20, 3, 4, 5, 7, None, "30001O", "2014O", "40001O"),
        ("A3", "S", "501O", 10, 20, 3, 4, 5, None, "20032O", "30001O", "2014O", ""),
    ]
    path = os.path.join(scratch_dir, "active")
    spark.createDataFrame(rows, schema).write.parquet(path)
    raw = read_active(spark, path)
    kept = clean_active(active_typed(raw, positional_columns(raw)))
    assert sorted(r["vehicle_id"] for r in kept.collect()) == ["A1", "A3"]
