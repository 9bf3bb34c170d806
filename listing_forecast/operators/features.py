"""Feature engineering: train/test sides, category vocabularies, one-hot layout and vectors.

Categorical codes are indexed by descending frequency in the training rows (ties by code in
binary order) and one-hot encoded with ``k - 1`` slots for ``k`` values: the rarest value sets no
slot. A value never seen in training also sets no slot, so scoring new inventory never fails.
The vector is the five one-hot blocks followed by the unscaled numeric fields.
"""

from pyspark.ml.feature import (
    OneHotEncoder, OneHotEncoderModel, SQLTransformer, StringIndexer, VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_forecast.functions.split import hash_side
from listing_forecast.operators.ranking import position_within

FEATURES = "features"


def is_indexed(stages: list) -> bool:
    """True when fitted encoding stages feed indexed codes (no one-hot stage)."""
    return not any(isinstance(stage, OneHotEncoderModel) for stage in stages)


def index_col(c: str) -> str:
    return f"{c}_index"


def slot_col(c: str) -> str:
    return f"{c}_slot"


def vec_col(c: str) -> str:
    return f"{c}_vec"


def with_hash_side(df: DataFrame, key: str = "vehicle_id") -> DataFrame:
    """Adds ``side`` ('train' or 'test') from a stable hash of the key."""
    return df.withColumn("side", hash_side(F.col(key)))


def with_random_side(df: DataFrame, seed: int, keys, train_share: float = 0.7) -> DataFrame:
    """Adds ``side`` row by row; a vehicle may land on both sides. The side is drawn from a hash
    of the seed and the row's ``keys``, so it depends neither on row order nor on partitions."""
    steps = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(steps))
    return df.withColumn(
        "side", F.when(draw < int(train_share * steps), F.lit("train")).otherwise(F.lit("test"))
    )


def category_counts(df: DataFrame, columns) -> DataFrame:
    """``(column, value, n_rows)`` for every value of every categorical column.

    The columns are stacked into one (column, value) stream and counted with one aggregation,
    combined on the map side, instead of one scan per column.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    ).alias("pair")
    return (
        df.select(pairs)
        .select("pair.column", "pair.value")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def category_index(df: DataFrame, columns) -> DataFrame:
    """``(column, value, n_rows, index)``: index 0 for the most frequent value of a column, ties
    broken by value in ascending binary order; indices run 0..k-1 without gaps."""
    counts = category_counts(df, columns)
    ranked = position_within(
        counts, "column", [F.col("n_rows").desc(), F.col("value").asc()], "index"
    )
    return ranked.select("column", "value", "n_rows", "index")


def one_hot_layout(index: DataFrame) -> DataFrame:
    """``(column, value, slot, width)`` from a category index: value ``i`` sets slot ``i``, the
    last value (index k-1) sets none, and every block is ``k - 1`` wide."""
    widths = index.groupBy("column").agg((F.count(F.lit(1)) - 1).cast("int").alias("width"))
    return index.join(widths, "column").select(
        "column", "value",
        F.when(F.col("index") < F.col("width"), F.col("index")).cast("int").alias("slot"),
        "width",
    )


ONE_HOT = "one_hot"
INDEXED = "indexed"


def fit_encoding(train: DataFrame, categorical, numeric, encoding: str = ONE_HOT) -> list:
    """Fits the encoding stages on training rows and returns them as transformers.

    ``one_hot`` stages: one multi-column ``StringIndexer`` (one pass for all columns), a SQL
    stage that maps unseen values onto the all-zero last value, a ``OneHotEncoder`` with
    ``k - 1`` slots and a ``VectorAssembler``. ``indexed`` stages: the indexer and an assembler
    of the index columns, which keep their category metadata, so trees split on sets of codes
    directly; the vector has one slot per column instead of one per code, which keeps tree
    training cost independent of vocabulary size. The stages go into the saved model, so scoring never refits them.
    """
    categorical = list(categorical)
    indexer = StringIndexer(
        inputCols=categorical,
        outputCols=[index_col(c) for c in categorical],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    ).fit(train)
    if encoding == INDEXED:
        assembler = VectorAssembler(
            inputCols=[index_col(c) for c in categorical] + list(numeric),
            outputCol=FEATURES,
            handleInvalid="error",
        )
        return [indexer, assembler]
    if encoding != ONE_HOT:
        raise ValueError(f"unknown encoding: {encoding!r}")
    last = {c: len(labels) - 1 for c, labels in zip(categorical, indexer.labelsArray)}
    clip = SQLTransformer(
        statement="SELECT *, "
        + ", ".join(f"least({index_col(c)}, {float(last[c])}) AS {slot_col(c)}" for c in categorical)
        + " FROM __THIS__"
    )
    encoder = OneHotEncoder(
        inputCols=[slot_col(c) for c in categorical],
        outputCols=[vec_col(c) for c in categorical],
        dropLast=True,
        handleInvalid="error",
    )
    # The encoder only looks for each column's greatest index, which is known.
    greatest = train.sparkSession.range(1).select(
        *[F.lit(float(max(last[c], 0))).alias(slot_col(c)) for c in categorical])
    assembler = VectorAssembler(
        inputCols=[vec_col(c) for c in categorical] + list(numeric),
        outputCol=FEATURES,
        handleInvalid="error",
    )
    return [indexer, clip, encoder.fit(greatest), assembler]


def vector_parts(df: DataFrame, features: str = FEATURES) -> DataFrame:
    """Replaces a vector column by ``size``, ``indices`` and ``values`` of its non-zero entries.

    The vector's own storage (sparse or dense) is read as it is, so a wide sparse vector is never
    expanded to a dense array.
    """
    stored = F.unwrap_udt(features)
    dense = stored["type"] == 1
    size = F.when(dense, F.size(stored["values"])).otherwise(stored["size"])
    positions = F.when(
        dense,
        F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>")),
    ).otherwise(stored["indices"])
    pairs = F.filter(
        F.arrays_zip(positions.alias("i"), stored["values"].alias("x")), lambda p: p["x"] != 0
    )
    return (
        df.withColumn("_pairs", pairs)
        .withColumn("size", size.cast("int"))
        .withColumn("indices", F.transform("_pairs", lambda p: p["i"].cast("int")))
        .withColumn("values", F.transform("_pairs", lambda p: p["x"]))
        .drop("_pairs", features)
    )
