from pyspark.sql import functions as F

from listing_forecast.constants import ACCEPTED_YEARS, NUMERIC_WITH_VIEWS
from listing_forecast.functions import field_count, lenient_number, trim_controls
from listing_forecast.operators import cleaning
from listing_forecast.sources import HISTORY, header_of, parse_lines, short_lines

from helpers import HISTORY_HEADER, history_line, line_table


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "value string").select(expr).first()[0]


def test_field_count_follows_split_rules(spark):
    cases = {
        "": 1, "abc": 1, ",": 0, ",,,": 0, "a,,": 1, ",a": 2, ",,a,,": 3, "a, ": 2,
        "a,b,\r": 3, "a,b": 2,
    }
    for text, expected in cases.items():
        assert _one(spark, field_count(F.col("value")), text) == expected, repr(text)


def test_trim_removes_only_low_control_characters(spark):
    assert _one(spark, trim_controls(F.col("value")), " \t V2 \r") == "V2"
    assert _one(spark, trim_controls(F.col("value")), " V2 ") == " V2 "
    assert _one(spark, trim_controls(F.col("value")), "  ") == ""


def test_lenient_number(spark):
    cases = {
        "42000": 42000.0, "42000.0": 42000.0, "12.5": 12.5, "-3": -3.0, "+4": 4.0,
        " 7 ": 7.0, "": None, "NULL": None, "n/a": None, "1e5": None, "NaN": None,
        "Infinity": None, "12.": None, ".5": None, "1,000": None,
    }
    for text, expected in cases.items():
        assert _one(spark, lenient_number(F.col("value")), text) == expected, repr(text)


def test_padded_fields_are_trimmed(spark):
    """Each kind of padding counts, also in one field only and around trailing empty fields."""
    plain = history_line("V1")
    lines = [HISTORY_HEADER, plain, *[plain.replace("V1", f"{c}V1{c}") for c in "\x00\t\r\x1f "], plain + ",,"]
    table = line_table(spark, lines)
    parsed = parse_lines(table, HISTORY, HISTORY_HEADER).select(*HISTORY.columns)
    assert parsed.count() == 7 and parsed.distinct().count() == 1


# Made-up feed lines for the test: repeats, padding, both ends of the days range and bad values.
EDGE_LINES = [
    HISTORY_HEADER,
    history_line("V1", price="15999", views="120"),
    history_line("V1", price="15499", views="140"),
    history_line(" V2 ", dma=" 502O ", make=" 20068O ", year="2017O", days="1"),
    history_line("V3", make="44763O", year="2007O", days="180"),
    HISTORY_HEADER,
    history_line("V4", days="0"),
    history_line("V5", days="181"),
    history_line("V6", days="n/a"),
    history_line("V7", make="200320"),
    history_line("V8", year="2006O"),
    history_line("V9", price=""),
    history_line("V10", days="12.5"),
]


def test_header_is_removed_everywhere(spark):
    lines = line_table(spark, EDGE_LINES)
    header = header_of(lines)
    assert header == HISTORY_HEADER
    parsed = parse_lines(lines, HISTORY, header)
    assert parsed.count() == len(EDGE_LINES) - 2


def test_clean_history_keeps_the_expected_rows(spark):
    lines = line_table(spark, EDGE_LINES)
    clean = cleaning.clean_history(lines, header_of(lines))
    ids = sorted(r["vehicle_id"] for r in clean.collect())
    assert ids == sorted(["V1", "V1", "V2", "V3", "V8", "V9", "V10"])
    v2 = clean.where("vehicle_id = 'V2'").first()
    assert v2["dma_code"] == "502O" and v2["make_id"] == "20068O"
    v9 = cleaning.fill_zero(clean, NUMERIC_WITH_VIEWS).where("vehicle_id = 'V9'").first()
    assert v9["price"] == 0.0


def test_year_filter_and_drop_give_forest_rows(spark):
    lines = line_table(spark, EDGE_LINES)
    clean = cleaning.clean_history(lines, header_of(lines))
    boosted_active = cleaning.filter_allowed(clean, "model_year", ACCEPTED_YEARS)
    assert boosted_active.count() == 6
    forest = cleaning.drop_incomplete(boosted_active, NUMERIC_WITH_VIEWS)
    assert forest.count() == 5


def test_short_lines_are_quarantined_not_parsed(spark):
    lines = line_table(spark, [
        HISTORY_HEADER,
        "V1,x,501O",
        history_line("V2")[: history_line("V2").rfind(",") + 1],
        "",
        ",,,,",
        history_line("V3"),
    ])
    header = header_of(lines)
    short = {r["line_no"]: r["n_fields"] for r in short_lines(lines, HISTORY, header).collect()}
    assert short == {2: 3, 3: 14, 4: 1, 5: 0}
    assert [r["vehicle_id"] for r in parse_lines(lines, HISTORY, header).collect()] == ["V3"]


def test_header_variants_are_not_the_header(spark):
    lines = line_table(spark, [
        HISTORY_HEADER,
        HISTORY_HEADER.upper(),
        "\ufeff" + HISTORY_HEADER,
        HISTORY_HEADER + ",extra",
        history_line("V1"),
    ])
    header = header_of(lines)
    report = {r["outcome"]: r["n_lines"]
              for r in cleaning.outcome_counts(lines, HISTORY, header).collect()}
    assert report["header"] == 1
    assert sum(report.values()) == 5
    assert report["kept"] == 1


def test_filter_report_counts_every_line_once(spark):
    lines = line_table(spark, EDGE_LINES + ["junk"])
    header = header_of(lines)
    report = {r["outcome"]: r["n_lines"]
              for r in cleaning.outcome_counts(lines, HISTORY, header).collect()}
    assert report == {
        "header": 2, "short_line": 1, "days_invalid": 3, "make_not_allowed": 1,
        "year_not_allowed": 1, "numeric_missing": 1, "kept": 5,
    }
