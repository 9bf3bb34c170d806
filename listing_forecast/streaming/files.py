"""Structured Streaming over feed files as they land.

A landing folder receives line tables (Parquet files with ``file_name, line_no, value``), in
feed order. Each job is a ``readStream`` over that folder with a ``foreachBatch`` writer:

* every output is partitioned by ``batch_id`` and written with dynamic partition overwrite, so a
  micro-batch replayed after a failure replaces its own partition instead of adding rows twice;
* the stream's checkpoint records which files were committed, so a restarted job resumes after
  the last committed batch without losing or repeating lines;
* the header line is fixed when a stream first starts (line 1 of the smallest file name landed
  by then) and stored beside the checkpoint, so every batch and every restart drops the same
  header.

``available_now=True`` processes everything that has landed and stops (a scheduled run);
otherwise the query keeps running with ``processing_time`` triggers.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listing_forecast.constants import NUMERIC_NO_VIEWS
from listing_forecast.operators import cleaning
from listing_forecast.operators.models import check_columns, load_model, score
from listing_forecast.sources.layouts import HISTORY, SNAPSHOT, Layout
from listing_forecast.sources.lines import header_of

LINES_SCHEMA = "file_name string, line_no int, value string"
TOTALS_SCHEMA = "dma_code string, n_rows long, sum_days double, min_days double, max_days double"
VEHICLES_SCHEMA = "dma_code string, new_vehicles long"


def read_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = None) -> DataFrame:
    """The landing folder as a stream of line rows, oldest files first."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


class StoredHeader:
    """The stream's header line, fixed when the stream first starts and kept in ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.known = False
        self.value = None

    def load(self) -> bool:
        try:
            rows = self.spark.read.schema("header string").parquet(self.path).collect()
        except AnalysisException:  # nothing stored yet
            return False
        if not rows:
            return False
        self.known, self.value = True, rows[0]["header"]
        return True

    def resolve(self, landed: DataFrame) -> "str | None":
        if self.known or self.load():
            return self.value
        header = header_of(landed)
        if header is None:
            raise ValueError("no feed file has landed yet; start the stream after the first one")
        self.spark.createDataFrame([(header,)], "header string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(self.path)
        self.known, self.value = True, header
        return header


def _start(stream: DataFrame, handler, checkpoint_location: str, available_now: bool,
           processing_time: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_location
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_stream(
    spark: SparkSession, landing_dir: str, clean_dir: str, quarantine_dir: str,
    checkpoint_dir: str, layout: Layout = HISTORY, files_per_trigger: int = None,
    available_now: bool = True, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Parse, validate and type landing lines per micro-batch; append clean rows and the
    quarantine (with the rule each line failed)."""
    header = stream_header(spark, landing_dir, checkpoint_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = cleaning.classify_lines(batch, layout, header).persist()
        try:
            _write_batch(cleaning.typed_clean(classified, layout), clean_dir, batch_id)
            _write_batch(cleaning.rejected_lines(classified), quarantine_dir, batch_id)
        finally:
            classified.unpersist()

    stream = read_line_stream(spark, landing_dir, files_per_trigger)
    return _start(stream, handle, f"{checkpoint_dir}/stream", available_now, processing_time)


def stream_header(spark: SparkSession, landing_dir: str, checkpoint_dir: str) -> "str | None":
    """The header of a stream, fixed when it first starts: line 1 of the smallest file name
    landed so far, stored beside the checkpoint so restarts reuse it."""
    stored = StoredHeader(spark, f"{checkpoint_dir}/header")
    if stored.load():
        return stored.value
    landed = spark.read.schema(LINES_SCHEMA).parquet(landing_dir)
    return stored.resolve(landed)


def market_summary_stream(
    spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
    files_per_trigger: int = None, available_now: bool = True,
    processing_time: str = "1 minute",
) -> list:
    """Per-market days-on-sale totals kept current as history files land.

    Two streaming queries over the same cleaned stream, each with its own checkpoint:

    * ``totals`` writes per micro-batch and market the row count and the sum, min and max of
      days (partials, one row per market and batch);
    * ``vehicles`` keeps every (market, vehicle) pair seen so far in Spark's state store
      (``dropDuplicates`` without a watermark, since an exact distinct count needs them all),
      so each batch emits only pairs never seen before, and writes their count per market.

    Both write with dynamic partition overwrite by batch id, so replayed batches replace
    themselves. :func:`summarize` combines the partials into the current summary. The pair
    state is hash-partitioned by market and vehicle, so a market holding a large share of the
    rows is spread over all state partitions; for large state, set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider before the first
    start. The number of state partitions is taken from ``spark.sql.shuffle.partitions`` at the
    first start and kept in the checkpoint, so size it for the expected state then. The header
    is fixed by the first landed file (see :func:`stream_header`).
    """
    header = stream_header(spark, landing_dir, checkpoint_dir)
    lines = read_line_stream(spark, landing_dir, files_per_trigger)
    clean = cleaning.clean_history(lines, header).select("dma_code", "vehicle_id", "days")

    def totals(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("dma_code").agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("days").alias("sum_days"),
            F.min("days").alias("min_days"), F.max("days").alias("max_days"),
        )
        _write_batch(partial, f"{state_dir}/totals", batch_id)

    def vehicles(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("dma_code").agg(F.count(F.lit(1)).alias("new_vehicles"))
        _write_batch(counts, f"{state_dir}/vehicles", batch_id)

    firsts = clean.select("dma_code", "vehicle_id").dropDuplicates(["dma_code", "vehicle_id"])
    return [
        _start(clean, totals, f"{checkpoint_dir}/totals", available_now, processing_time),
        _start(firsts, vehicles, f"{checkpoint_dir}/vehicles", available_now, processing_time),
    ]


def summarize(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current per-market summary from the durable partials of both queries; empty until
    the first clean row arrives."""
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{state_dir}/totals").groupBy("dma_code").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("sum_days").alias("sum_days"),
        F.min("min_days").alias("min_days"),
        F.max("max_days").alias("max_days"),
    )
    vehicles = spark.read.schema(VEHICLES_SCHEMA).parquet(f"{state_dir}/vehicles").groupBy("dma_code").agg(
        F.sum("new_vehicles").cast("bigint").alias("n_vehicles")
    )
    return totals.join(vehicles, "dma_code", "left").select(
        "dma_code", "n_rows", F.coalesce("n_vehicles", F.lit(0)).cast("bigint").alias("n_vehicles"),
        (F.col("sum_days") / F.col("n_rows")).alias("mean_days"), "min_days", "max_days",
    )


def score_snapshot_stream(
    spark: SparkSession, landing_dir: str, model_path: str, output_dir: str,
    quarantine_dir: str, checkpoint_dir: str, as_of=None, files_per_trigger: int = None,
    available_now: bool = True, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Score snapshot lines with a saved model as they land; append one flat forecast row per
    clean line and quarantine the rejected ones. The model is loaded and checked once, before
    the stream starts."""
    from listing_forecast.plans.jobs import flat_forecast

    model = load_model(model_path)
    header = stream_header(spark, landing_dir, checkpoint_dir)
    check_columns(model, cleaning.clean_snapshot(spark.createDataFrame([], LINES_SCHEMA), header))

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = cleaning.classify_lines(batch, SNAPSHOT, header).persist()
        try:
            rows = cleaning.fill_zero(cleaning.typed_clean(classified, SNAPSHOT), NUMERIC_NO_VIEWS)
            scored = score(model, rows, keep=["vehicle_id"])
            _write_batch(flat_forecast(scored, as_of), output_dir, batch_id)
            _write_batch(cleaning.rejected_lines(classified), quarantine_dir, batch_id)
        finally:
            classified.unpersist()

    stream = read_line_stream(spark, landing_dir, files_per_trigger)
    return _start(stream, handle, f"{checkpoint_dir}/stream", available_now, processing_time)
