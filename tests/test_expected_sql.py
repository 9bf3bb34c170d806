"""Every query with expected-result SQL returns the same rows as DuckDB running that SQL."""

import os

import duckdb
import pytest

from listing_forecast.plans import ingest, modeling, summaries
from listing_forecast.plans.expected_sql import expected_sql

from helpers import normalized

QUERIES = {
    **{name: getattr(ingest, name) for name in (
        "history_header_removal", "history_parse", "history_short_lines", "snapshot_parse",
        "history_duplicate_lines", "history_filter_report", "history_ingest", "snapshot_ingest",
        "active_ingest", "active_merged_read", "active_ordinal_projection",
        "required_columns_filter", "days_range_filter", "make_allow_filter", "year_allow_filter",
        "lenient_numeric_cast", "zero_fill_numeric", "drop_incomplete_rows",
        "hash_train_test_split", "preview_rows",
    )},
    **{name: getattr(summaries, name) for name in (
        "days_on_sale_by_market", "days_on_sale_by_make_year", "repeated_vehicle_report",
        "active_inventory_by_market", "snapshot_latest_per_vehicle", "category_index",
        "one_hot_encoding", "category_cardinality", "unseen_active_categories",
        "feature_assembly",
    )},
    "scored_vehicle_audit": modeling.scored_vehicle_audit,
    "export_key": modeling.export_key,
}


def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("history_lines", "snapshot_lines", "active_listings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    """The smallest scale factor, and the copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_expected_sql(spark, tables_dir, name):
    sql = expected_sql()[name]
    got_df = QUERIES[name](spark, tables_dir)
    cur = duck(tables_dir).execute(sql)
    assert list(got_df.columns) == [d[0] for d in cur.description]
    assert normalized(got_df.collect()) == normalized(cur.fetchall())


def test_every_expected_sql_has_a_query():
    assert set(expected_sql()) - {"stream_ingest_history_files", "stream_market_days_summary"} <= set(QUERIES)
