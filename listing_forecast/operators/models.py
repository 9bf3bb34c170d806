"""Tree-ensemble regressors for days on sale, saved and loaded with their encodings.

A fitted model is one ``PipelineModel``: indexer, unseen-value mapping, one-hot encoder,
assembler and the regressor (or, with indexed codes, indexer, assembler and regressor). Saving
it keeps the category encoding learned in training, so a later job scores new rows with exactly
the slots the trees were trained on. Trees over many one-hot slots come after a slicer that passes on
the few slots they need.
"""

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler, VectorSlicer
from pyspark.ml.regression import (
    DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressionModel, GBTRegressor,
    RandomForestRegressionModel, RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_forecast.constants import CATEGORICAL, NUMERIC_WITH_VIEWS
from listing_forecast.operators.features import (
    FEATURES, ONE_HOT, fit_encoding, index_col, is_indexed, slot_col, vec_col,
)
from listing_forecast.operators.wide_trees import (
    FEW_SLOTS, fit_forest_on_needed_slots, fit_on_needed_slots,
)
from listing_forecast.session import spread

PREDICTION = "prediction"
SLOTS = "slots"


@dataclass(frozen=True)
class BoostedSettings:
    """Gradient-boosted trees with squared error."""
    max_iter: int = 5
    max_depth: int = 3
    step_size: float = 0.001
    min_instances_per_node: int = 3
    max_bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class ForestSettings:
    """Random forest: bootstrap samples, a third of the features tried per split."""
    num_trees: int = 3
    max_depth: int = 3
    min_instances_per_node: int = 1
    max_bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed the model."""
    categorical: tuple = CATEGORICAL
    numeric: tuple = NUMERIC_WITH_VIEWS
    label: str = "days"
    encoding: str = ONE_HOT


def regressor(settings, label: str = "days"):
    """The Spark ML estimator for a settings object."""
    if isinstance(settings, BoostedSettings):
        return GBTRegressor(
            featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION,
            maxIter=settings.max_iter, maxDepth=settings.max_depth, stepSize=settings.step_size,
            minInstancesPerNode=settings.min_instances_per_node, maxBins=settings.max_bins,
            lossType="squared", subsamplingRate=1.0, featureSubsetStrategy="all",
            seed=settings.seed,
        )
    if isinstance(settings, ForestSettings):
        return RandomForestRegressor(
            featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION,
            numTrees=settings.num_trees, maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_instances_per_node, maxBins=settings.max_bins,
            featureSubsetStrategy="onethird", bootstrap=True, seed=settings.seed,
        )
    raise TypeError(f"unknown model settings: {settings!r}")


def fit_model(train: DataFrame, spec: FeatureSpec, settings) -> PipelineModel:
    """Fits encodings and the regressor on training rows only."""
    return fit_models(train, spec, [settings])[0]


def fit_models(train: DataFrame, spec: FeatureSpec, settings: list) -> list:
    """One model per entry of ``settings``, all on the same rows and the same encodings.

    The training rows are persisted while the encoders and trees make their passes, then
    released.
    """
    cols = list(dict.fromkeys([*spec.categorical, *spec.numeric, spec.label]))
    rows, slotted = spread(train.select(*cols)).persist(), None
    try:
        stages = fit_encoding(rows, spec.categorical, spec.numeric, spec.encoding)
        encoded = PipelineModel(stages=stages).transform(rows)
        widths = [] if is_indexed(stages) else [len(x) - 1 for x in stages[0].labelsArray]
        n_slots, models = sum(widths), []
        for setting in settings:
            estimator = regressor(setting, spec.label)
            if n_slots > FEW_SLOTS:
                if slotted is None:
                    indexed = PipelineModel(stages=stages[:2]).transform(rows)
                    slotted = with_slots(indexed, spec, widths).persist()
                    # The trainer looks at one row first, for which a single task would encode a
                    # whole partition while the others wait.
                    slotted.count()
                    numbers = dict(enumerate(spec.numeric, n_slots))
                    kept = set(numbers) or {0}
                if isinstance(estimator, GBTRegressor):
                    needed = fit_on_needed_slots(estimator, slotted, SLOTS, numbers, kept)
                else:
                    needed = fit_forest_on_needed_slots(estimator, slotted, SLOTS, numbers)
                models.append(PipelineModel(stages=[*stages, *needed]))
                continue
            if is_indexed(stages):
                # Every code of a column (plus the unseen bucket) needs its own bin.
                widest = max(len(labels) for labels in stages[0].labelsArray) + 1
                estimator.setMaxBins(max(setting.max_bins, widest))
            models.append(PipelineModel(stages=[*stages, estimator.fit(encoded)]))
    finally:
        if slotted is not None:
            slotted.unpersist()
        rows.unpersist()
    return models


def with_slots(indexed: DataFrame, spec: FeatureSpec, widths: list) -> DataFrame:
    """The numbers and label of indexed rows, and the positions of the one-hot slots they set."""
    slots, start = [], 0
    for column, width in zip(spec.categorical, widths, strict=True):
        slot = F.col(slot_col(column)).cast("int")
        slots.append(F.when(slot < width, slot + start))
        start += width
    return indexed.select(
        *dict.fromkeys([*spec.numeric, spec.label]), F.array_compact(F.array(*slots)).alias(SLOTS))


def required_columns(model: PipelineModel) -> list:
    """Input columns the model reads, in order: the categorical codes, then the numbers."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    codes = list(indexer.getInputCols())
    encoded = {vec_col(c) for c in codes} | {index_col(c) for c in codes}
    return codes + [c for c in assembler.getInputCols() if c not in encoded]


def check_columns(model: PipelineModel, df: DataFrame) -> None:
    """Raises ``ValueError`` naming every column the model needs that ``df`` lacks."""
    missing = [c for c in required_columns(model) if c not in df.columns]
    if missing:
        raise ValueError(f"the model needs column(s) missing from the rows: {', '.join(missing)}")


def score(model: PipelineModel, df: DataFrame, keep: list = None) -> DataFrame:
    """``keep`` columns of ``df`` (all by default) plus ``prediction`` (untruncated days)."""
    check_columns(model, df)
    keep = list(df.columns) if keep is None else list(keep)
    return model.transform(df).select(*keep, PREDICTION)


def save_model(model: PipelineModel, path: str) -> None:
    """Saves the whole pipeline, replacing an earlier model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str, session: SparkSession = None) -> PipelineModel:
    """Loads a pipeline saved by :func:`save_model`, boosted or forest alike, optionally
    through a given session."""
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)


def ensemble(model: PipelineModel):
    """The fitted regressor at the end of the pipeline."""
    return model.stages[-1]


def tree_weights(model: PipelineModel) -> list:
    """Weight of each tree in the model's prediction (a forest averages its trees)."""
    last = ensemble(model)
    if isinstance(last, GBTRegressionModel):
        return list(last.treeWeights)
    if isinstance(last, RandomForestRegressionModel):
        n = len(last.trees)
        return [1.0 / n] * n
    if isinstance(last, DecisionTreeRegressionModel):
        return [1.0]
    raise TypeError(f"not a tree model: {last!r}")


def feature_names(model: PipelineModel) -> list:
    """Name of every feature the trees read: ``column=value`` for one-hot slots, the column otherwise."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    labels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    by_vec = {vec_col(c): c for c in labels}
    by_index = {index_col(c): c for c in labels}
    names = []
    for col in assembler.getInputCols():
        if col in by_vec:
            source = by_vec[col]
            names.extend(f"{source}={value}" for value in labels[source][:-1])
        else:
            names.append(by_index.get(col, col))
    kept = kept_positions(model)
    return names if kept is None else [names[i] for i in kept]


def kept_positions(model: PipelineModel) -> "list | None":
    """Positions in the assembled vector of the features passed on to the trees; None for all."""
    return next((s.getIndices() for s in model.stages if isinstance(s, VectorSlicer)), None)


def feature_blocks(model: PipelineModel) -> list:
    """``(column, end)`` in feature order: the trees' features before ``end`` that no earlier entry
    covers come from the column, which may have several entries."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    labels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    source = {name(c): c for c in labels for name in (vec_col, index_col)}
    blocks, end = [], 0
    for col in assembler.getInputCols():
        column = source.get(col, col)
        end += len(labels[column]) - 1 if column in labels and col == vec_col(column) else 1
        blocks.append((column, end))
    kept = kept_positions(model)
    if kept is None:
        return blocks
    ends = [end for _, end in blocks]
    # Columns whose slots were all left out come first, with none.
    return [(c, 0) for c, _ in blocks] + [
        (blocks[bisect_right(ends, feature)][0], i) for i, feature in enumerate(kept, 1)]


def with_tree_predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``_tree_0, _tree_1, ...``: what each tree of the model predicts by itself."""
    check_columns(model, df)
    out = PipelineModel(stages=model.stages[:-1]).transform(df)
    for i, tree in enumerate(ensemble(model).trees):
        out = tree.copy({tree.predictionCol: f"_tree_{i}"}).transform(out)
    return out


def prediction_range(model: PipelineModel, df: DataFrame, keep: list) -> DataFrame:
    """``keep`` columns plus ``low, prediction, high``: least, mean and greatest prediction of a
    forest's trees, as a rough interval around each forecast."""
    trees = F.array(*[f"_tree_{i}" for i in range(len(ensemble(model).trees))])
    mean = F.aggregate(trees, F.lit(0.0), lambda total, x: total + x) / F.size(trees)
    low, high = F.array_min(trees), F.array_max(trees)
    return with_tree_predictions(model, df).select(
        *keep, low.alias("low"),
        # Rounding of the mean must not carry it past equal trees.
        F.least(F.greatest(mean, low), high).alias("prediction"), high.alias("high"),
    )


def staged_predictions(model: PipelineModel, df: DataFrame, keep: list) -> DataFrame:
    """``keep`` columns plus ``pred_1 .. pred_n``: the prediction of the model made of its first
    ``i`` trees, for every ``i``. All trees are evaluated in one pass over the rows."""
    out = with_tree_predictions(model, df)
    running, cols = None, []
    for i, w in enumerate(tree_weights(model)):
        term = F.col(f"_tree_{i}") * F.lit(w)
        running = term if running is None else running + term
        cols.append(running.alias(f"pred_{i + 1}"))
    return out.select(*keep, *cols)


def fit_single_split(df: DataFrame, feature: str, label: str) -> DecisionTreeRegressionModel:
    """One depth-1 regression tree on a single feature of 0 and 1, no sampling.

    The feature is marked as two-valued: thresholds of plain numbers are looked for in a sample,
    which can miss a rare value.
    """
    marked = F.col(feature).alias(feature, metadata={"ml_attr": {"name": feature, "type": "binary"}})
    assembled = VectorAssembler(inputCols=[feature], outputCol=FEATURES).transform(
        df.select(label, marked)
    )
    return DecisionTreeRegressor(
        featuresCol=FEATURES, labelCol=label, maxDepth=1, minInstancesPerNode=1, maxBins=32,
        impurity="variance",
    ).fit(assembled)


def stage_path(model_path: str, model: PipelineModel, index: int) -> str:
    """Folder of one saved stage inside a saved pipeline."""
    digits = len(str(len(model.stages)))
    return f"{model_path.rstrip('/')}/stages/{index:0{digits}d}_{model.stages[index].uid}"


def stored_nodes(spark: SparkSession, model_path: str, model: PipelineModel) -> DataFrame:
    """The saved ensemble's node table, with the ``treeID`` that a single tree lacks."""
    nodes = spark.read.parquet(f"{stage_path(model_path, model, len(model.stages) - 1)}/data")
    return nodes if "treeID" in nodes.columns else nodes.withColumn("treeID", F.lit(0))


def feature_importance(spark: SparkSession, model_path: str) -> DataFrame:
    """``feature, n_splits, importance``: each input column's share of a saved ensemble's gain.

    A split gains the number of training rows at its node times the fall in variance, weighted
    by its tree. A category column sums its slots; columns without splits have 0.
    """
    model = load_model(model_path)
    weights = spark.createDataFrame(
        list(enumerate(tree_weights(model))), "treeID int, tree_weight double"
    )
    blocks = feature_blocks(model)
    slot = F.col("nodeData.split.featureIndex")
    splits = stored_nodes(spark, model_path, model).where("nodeData.leftChild >= 0").select(
        F.col("treeID").cast("int").alias("treeID"),
        F.coalesce(*[F.when(slot < end, F.lit(name)) for name, end in blocks]).alias("feature"),
        (F.col("nodeData.rawCount") * F.col("nodeData.gain")).alias("gain"),
    )
    gains = splits.join(weights, "treeID").groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_splits"), F.sum(F.col("gain") * F.col("tree_weight")).alias("gain")
    )
    every = spark.createDataFrame([(name,) for name in dict(blocks)], "feature string")
    # One row per input column, so a window over all of them stays tiny.
    total = F.sum("gain").over(Window.partitionBy())
    return every.join(gains, "feature", "left").select(
        "feature", F.coalesce("n_splits", F.lit(0)).cast("bigint").alias("n_splits"),
        F.coalesce(F.when(total > 0, F.col("gain") / total), F.lit(0.0)).alias("importance"),
    )


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """One row per node of every tree of a saved ensemble.

    Nodes come straight from the saved model's node table (``data/``), so large ensembles are
    read in parallel. ``feature`` names the input column, ``column=value`` for a one-hot slot;
    rows whose feature value is at most ``threshold`` go to ``left_id``. One-hot slots are split
    as two-valued categories, which is written here as threshold 0.5 with the children ordered
    so that value 0 goes left. In a model with indexed codes a split on a set of codes is
    written as ``column in {code,...}`` (those codes go left) with no threshold.
    """
    model = load_model(model_path)
    nodes = stored_nodes(spark, model_path, model)
    weights = spark.createDataFrame(
        list(enumerate(tree_weights(model))), "treeID int, tree_weight double"
    )
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    code_labels = {c: list(labels) + ["(unseen)"]
                   for c, labels in zip(indexer.getInputCols(), indexer.labelsArray)}
    names = spark.createDataFrame(
        [(i, name, code_labels.get(name)) for i, name in enumerate(feature_names(model))],
        "featureIndex int, feature string, labels array<string>",
    )
    flat = nodes.select(
        F.col("treeID").cast("int").alias("treeID"),
        F.col("nodeData.id").alias("node_id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("featureIndex"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("cats"),
        F.col("nodeData.split.numCategories").alias("numCategories"),
    )
    leaf = F.col("left") < 0
    continuous = F.col("numCategories") < 0
    code_set = F.col("labels").isNotNull()
    zero_goes_left = F.array_contains("cats", 0.0) | code_set
    set_name = F.concat(
        F.col("feature"), F.lit(" in {"),
        F.array_join(F.transform("cats", lambda i: F.get(F.col("labels"), i.cast("int"))), ","),
        F.lit("}"),
    )
    joined = flat.join(F.broadcast(weights), "treeID").join(
        F.broadcast(names), "featureIndex", "left"
    )
    return joined.select(
        F.col("treeID").alias("tree_id"),
        "tree_weight",
        F.col("node_id").cast("int").alias("node_id"),
        F.when(leaf, None).when(code_set & ~continuous, set_name).otherwise(F.col("feature"))
        .alias("feature"),
        F.when(leaf | code_set, None).when(continuous, F.get("cats", 0)).otherwise(F.lit(0.5))
        .alias("threshold"),
        F.when(leaf, None).when(continuous | zero_goes_left, F.col("left"))
        .otherwise(F.col("right")).cast("int").alias("left_id"),
        F.when(leaf, None).when(continuous | zero_goes_left, F.col("right"))
        .otherwise(F.col("left")).cast("int").alias("right_id"),
        "prediction",
    )
