"""Reports on made-up listing lines, with results worked out by hand."""

import datetime as dt
import os

import pytest
from listing_forecast.plans import summaries

from helpers import HISTORY_HEADER, history_line


def listing(vid, seen="x", sold="x", **fields):
    parts = history_line(vid, **fields).split(",")
    parts[9:11] = [seen, sold]
    return ",".join(parts)


@pytest.fixture()
def history(spark, scratch_dir):
    """Writes a history table from lines per week and returns its folder."""
    def write(weeks):
        rows = [
            (f"history/{week}/feed-000.csv", n, line)
            for week, lines in weeks.items() for n, line in enumerate([HISTORY_HEADER, *lines], 1)
        ]
        spark.createDataFrame(rows, "file_name string, line_no int, value string").write.parquet(
            os.path.join(scratch_dir, "history_lines.parquet"))
        return scratch_dir
    return write


def test_relisted_vehicles(spark, history):
    first = listing("A", "2017-01-01", "2017-01-10")
    folder = history({
        "2017-01-16": [first, first, listing("B", "2017-01-01", "2017-01-12"),
                       listing("C", "2017-01-11", "2017-01-12"), listing("D", "", "2017-02-30")],
        "2017-01-23": [first,  # the sale reported again: its week stays the earlier one
                       listing("A", "2017-01-15", "2017-01-20"),
                       listing("B", "2017-01-12", "2017-01-20"),  # not after the first sale
                       listing("D", "2017-03-05", "")],
        "2017-01-30": [listing("A", "2017-01-12", "no date"), listing("A", "2017-01-25", "")],
    })
    got = sorted(tuple(r) for r in summaries.relist_gap_report(spark, folder).collect())
    day = dt.date
    assert got == [
        ("A", day(2017, 1, 10), day(2017, 1, 12), 2),
        ("A", day(2017, 1, 20), day(2017, 1, 25), 5),
    ]


def test_repeated_vehicles(spark, history):
    a, b = listing("A", days="10"), listing("A", days="30")
    folder = history({"2017-01-16": [a, a, b, listing("B")], "2017-01-23": [a, listing("C", days="0")]})
    got = [tuple(r) for r in summaries.repeated_vehicle_report(spark, folder).collect()]
    assert got == [("A", 4, 2, 2, 10.0, 30.0)]


def test_days_by_market_and_by_make(spark, history):
    folder = history({"2017-01-16": [
        listing("A", dma="501O", days="10", price="100"), listing("A", dma="501O", days="20", price=""),
        listing("B", dma="501O", days="60", price="300"), listing("C", dma="", days="180"),
        listing("D", days="181"), listing("E", make="20032"),
    ]})
    markets = sorted(tuple(r) for r in summaries.days_on_sale_by_market(spark, folder).collect())
    assert markets == [("", 1, 1, 180.0, 180.0, 180.0), ("501O", 3, 2, 30.0, 10.0, 60.0)]
    makes = [tuple(r) for r in summaries.days_on_sale_by_make_year(spark, folder).collect()]
    assert makes == [("20032O", "2014O", 4, 67.5, pytest.approx((100 + 300 + 9000) / 3))]
