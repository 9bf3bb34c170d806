"""Plan shape: filters reach the scans, columns are pruned, no Python evaluation in plans."""

from pyspark.sql import functions as F

from listing_forecast.functions import lenient_number
from listing_forecast.plans import ingest, modeling, summaries


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_active_filters_reach_the_parquet_scan(spark, sf_small):
    plan = plan_text(summaries.active_inventory_by_market(spark, sf_small))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "In(make_id" in pushed[0] and "In(model_year" in pushed[0]


def test_market_report_reads_only_the_line_text(spark, sf_small):
    plan = plan_text(summaries.days_on_sale_by_market(spark, sf_small))
    assert "ReadSchema: struct<value:string>" in plan


def test_no_python_evaluation_in_plans(spark, sf_small):
    for df in (
        ingest.history_ingest(spark, sf_small),
        summaries.days_on_sale_by_market(spark, sf_small),
        summaries.category_index(spark, sf_small),
        modeling.batch_score_active(spark, sf_small),
    ):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_numbers_are_read_without_a_trim(spark):
    """The trim of a character set takes longer than all else that reading a number does."""
    rows = spark.range(1).select(F.concat(F.lit("\t 7"), "id", F.lit("\r")).alias("text"))
    read = rows.select(lenient_number(F.col("text")).alias("number"))
    assert read.first()["number"] == 70.0
    assert "trim" not in plan_text(read).lower()
