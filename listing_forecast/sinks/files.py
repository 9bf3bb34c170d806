"""File sinks: Parquet tables, JSON Lines documents and tab-separated key/value text."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list = None) -> None:
    """Parquet table at ``path``, replacing an earlier one."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new(df: DataFrame, path: str, keys: list) -> None:
    """Adds to the Parquet table at ``path`` the rows whose ``keys`` it does not hold yet, so a
    repeated run adds nothing. A missing table is started."""
    try:
        stored = df.sparkSession.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        df = df.join(stored.select(*keys), keys, "left_anti").select(*df.columns)
    df.write.mode("append").parquet(path)


def write_documents(df: DataFrame, path: str) -> None:
    """One JSON document per row (JSON Lines), replacing earlier output."""
    df.write.mode("overwrite").json(path)


def write_flat(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Flat JSON Lines; ``single_file`` shuffles into one partition at the end so the scoring
    before it keeps its parallelism."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").json(path)


def write_key_values(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """``key<TAB>value`` text lines with no header, quoting or escaping."""
    df.select(F.concat_ws("\t", F.col(key), F.col(value)).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def read_flat(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """The written lines as ``line`` text, exactly as stored."""
    return spark.read.text(path).select(F.col("value").alias("line"))
