"""How far two sets of rows differ in each feature, before a model trained on one scores the other.

Rows are counted per feature and value first, in one pass over each side, so what is sorted and
joined afterwards grows with the number of different values only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_forecast.operators.ranking import running_totals
from listing_forecast.session import materialize

SIDES = ["n_base", "n_other"]


def value_counts(base: DataFrame, other: DataFrame, categorical, numeric) -> DataFrame:
    """``feature, code, number, n_base, n_other`` for every value on either side: texts stand in
    ``code``, numbers in ``number``."""
    def value(column: str, code, number):
        return F.struct(F.lit(column).alias("feature"), code.cast("string").alias("code"),
                        number.cast("double").alias("number"))

    pairs = F.explode(F.array(
        *[value(c, F.col(c), F.lit(None)) for c in categorical],
        *[value(c, F.lit(None), F.col(c)) for c in numeric],
    )).alias("pair")
    both = base.select(F.lit(True).alias("is_base"), pairs).union(
        other.select(F.lit(False).alias("is_base"), pairs))
    return both.select("is_base", "pair.*").groupBy("feature", "code", "number").agg(
        F.count_if("is_base").alias("n_base"), F.count_if(~F.col("is_base")).alias("n_other"))


def feature_drift(base: DataFrame, other: DataFrame, categorical, numeric) -> DataFrame:
    """``feature, drift``: how far ``other`` differs from ``base`` in each column.

    For categories, half the summed differences between the shares of each value (total variation
    distance); values are compared exactly and null is a value of its own. For numbers, the greatest
    difference over all x between the shares of rows with a value of at most x (Kolmogorov-Smirnov
    distance); rows without a number are left out. Drift lies between 0 (equal distributions) and
    1 (nothing in common) and is null if either side has no rows.
    """
    counts = materialize(value_counts(base, other, categorical, numeric))
    codes = counts.where(F.col("feature").isin(list(categorical)))
    numbers = counts.where(F.col("feature").isin(list(numeric)) & F.col("number").isNotNull())
    upto = running_totals(numbers, "feature", "number", SIDES)
    totals = codes.union(numbers).groupBy("feature").agg(*[F.sum(n).alias(f"all_{n}") for n in SIDES])
    gap = F.abs(F.try_divide("n_base", "all_n_base") - F.try_divide("n_other", "all_n_other"))

    def measured(rows: DataFrame, drift) -> DataFrame:
        return rows.join(F.broadcast(totals), "feature").groupBy("feature").agg(drift.alias("drift"))

    found = measured(codes, F.sum(gap) / 2).union(measured(upto.select(counts.columns), F.max(gap)))
    every = counts.sparkSession.createDataFrame(
        [(c,) for c in (*categorical, *numeric)], "feature string")
    return every.join(found, "feature", "left")
