"""Trees over thousands of one-hot slots, at the cost of a few dozen.

Spark's trainer keeps and counts every slot of every row, so its cost grows with the number of
codes. A tree of depth 3 splits on seven slots at most. The trees are therefore trained on the
slots found so far, and one aggregation over all rows then compares every split with what each
left-out slot would have gained at that node. Slots that do as well join in and the trees are
trained again, until no node has a better split: boosted trees are those of training on all slots.

A forest tries a random third of the features at each node and takes the best of them. Features that
gain less than the one taken can't change that, whether they were drawn or not, so its trees are
those of one such draw from all slots. Its gains are compared on all rows, not on a tree's sample.
The draw goes by position, so slots that join in take the places of slots without use: nodes that
they don't improve stay as they are, and few trainings are needed.
"""

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_forecast.session import SINGLE_SPLIT_TASKS, fresh_path

#: Up to so many slots, all are trained on at once.
FEW_SLOTS = 128
#: Left-out slots that may join in for one node and training.
PER_NODE = 12
#: Gains that differ by less than this share of a node's squares count as equal.
ROUNDING = 1e-10
KEPT_FEATURES = "kept_features"
TWO_VALUED = {"ml_attr": {"type": "binary"}}


def fit_on_needed_slots(
    estimator: GBTRegressor, rows: DataFrame, slots: str, numbers: dict, kept: set,
) -> list:
    """The stages ``[slicer, model]`` that predict as ``estimator`` fitted on all features would.

    ``slots`` holds the positions of the one-hot slots that a row sets, and ``numbers`` the column
    at each other position. ``kept`` has the feature positions to begin with, all numbers among
    them, and takes up those found.
    """
    label = estimator.getLabelCol()
    while True:
        chosen, model, sliced = fit_on(estimator, rows, slots, numbers, sorted(kept))
        found = better_slots(model, stored_trees(model, rows.sparkSession), sliced, label, slots, kept)
        if not found:
            return [chosen, model]
        kept |= found


def fit_forest_on_needed_slots(
    estimator: RandomForestRegressor, rows: DataFrame, slots: str, numbers: dict,
) -> list:
    """The stages ``[slicer, model]`` of a forest that draws from all slots and ``numbers``."""
    label, needed = estimator.getLabelCol(), set(numbers) or {0}
    kept = list(dict.fromkeys([*sorted(needed), *best_slots(rows, label, slots, FEW_SLOTS)]))
    while True:
        chosen, model, sliced = fit_on(estimator, rows, slots, numbers, kept)
        trees = stored_trees(model, rows.sparkSession)
        found = better_slots(model, trees, sliced, label, slots, set(kept))
        if not found:
            return [chosen, model]
        needed |= {kept[split] for nodes in trees.values() for *_, split in nodes.values() if split >= 0}
        free = [place for place, feature in enumerate(kept) if feature not in needed]
        for slot in sorted(found):
            if free:
                kept[free.pop()] = slot
            else:
                kept.append(slot)
        needed |= found


def fit_on(estimator, rows: DataFrame, slots: str, numbers: dict, kept: list) -> tuple:
    """The slicer for the ``kept`` features, the model trained on them and its training rows.

    The slicer is for rows to be scored. Training rows have no vector of all features to slice:
    theirs is put together from the numbers and the slots they set.
    """
    chosen = VectorSlicer(
        inputCol=estimator.getFeaturesCol(), outputCol=KEPT_FEATURES, indices=kept)
    columns = {i: numbers.get(i, f"_slot_{i}") for i in kept}
    flags = [F.array_contains(slots, i).cast("double").alias(name, metadata=TWO_VALUED)
             for i, name in columns.items() if i not in numbers]
    sliced = VectorAssembler(inputCols=list(columns.values()), outputCol=KEPT_FEATURES).transform(
        rows.select("*", *flags)).select(KEPT_FEATURES, estimator.getLabelCol(), slots)
    return chosen, estimator.copy({estimator.featuresCol: KEPT_FEATURES}).fit(sliced), sliced


def best_slots(rows: DataFrame, label: str, slots: str, most: int) -> list:
    """Up to ``most`` slots, those first that would split all rows best."""
    sums = rows.select(label, F.explode(F.concat(F.array(F.lit(-1)), F.col(slots))).alias("slot")).groupBy(
        "slot").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("total")).persist()
    try:
        n_all, total_all = sums.where("slot = -1").select("n", "total").first()
        n, apart = F.col("n"), F.col("total") - F.col("n") * (total_all / n_all)
        best = sums.where((F.col("slot") >= 0) & (n < n_all)).orderBy(
            F.desc(apart * apart / n + apart * apart / (n_all - n)), "slot").limit(most)
        return [r.slot for r in best.collect()]
    finally:
        sums.unpersist()


def stored_trees(model, spark) -> dict:
    """Per tree of the model ``{node: (left, right, prediction, feature)}``; a leaf has a negative
    feature and children."""
    path, trees = fresh_path(spark, "trees"), {}
    model.write().save(path)
    for tree, node, *what in spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.prediction",
        "nodeData.split.featureIndex",
    ).collect():
        trees.setdefault(tree, {})[node] = what
    return dict(sorted(trees.items()))


def sides(nodes: dict, max_depth: int) -> list:
    """``(node, leaves on its left, leaves on its right)`` for every node above ``max_depth``.

    Leaves are numbered from left to right, as in the model's leaf column. A leaf that could have
    been split has itself on the left and nothing on the right.
    """
    number = {node: i for i, node in enumerate(leaves_of(nodes))}
    found = []

    def visit(node, depth):
        left, right, *_ = nodes[node]
        both = ([number[node]], []) if left < 0 else (visit(left, depth + 1), visit(right, depth + 1))
        if depth < max_depth:
            found.append((node, *both))
        return both[0] + both[1]

    visit(0, 0)
    return found


def leaves_of(nodes: dict) -> list:
    return sorted(node for node, (left, *_) in nodes.items() if left < 0)


def leaf_sums(model, trees: dict, rows: DataFrame, label: str, slots: str) -> DataFrame:
    """``tree, leaf, slot, n, total, squares``: what ``tree`` was trained on, summed over the leaf's
    rows that set the slot; slot -1 has all rows of the leaf. That is the label in a forest, and what
    the trees before left over of it in boosted trees.

    Rows are summed by slot and leaves first: what is left over depends on the leaves alone.
    """
    y, n = F.col(label), F.col("n")
    sums = model.transform(rows, {model.leafCol: "_leaves"}).select(
        y.cast("double").alias("y"), vector_to_array("_leaves").cast("array<int>").alias("leaves"),
        F.explode(F.concat(F.array(F.lit(-1)), F.col(slots))).alias("slot"),
    ).groupBy("leaves", "slot").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"),
        F.sum(F.col("y") * F.col("y")).alias("squares"),
    )
    boosted, before, parts = isinstance(model, GBTRegressionModel), F.lit(0.0), []
    for (tree, nodes), weight in zip(trees.items(), model.treeWeights, strict=True):
        leaf = F.get("leaves", F.lit(tree))
        parts.append(F.struct(
            F.lit(tree).alias("tree"), leaf.alias("leaf"), n.alias("n"),
            (F.col("total") - n * before).alias("total"),
            (F.col("squares") - 2 * before * F.col("total") + n * before * before).alias("squares"),
        ))
        if boosted:
            values = F.array(*[F.lit(weight * nodes[node][2]) for node in leaves_of(nodes)])
            before = before + F.get(values, leaf)
    return sums.select("slot", F.explode(F.array(*parts)).alias("part")).groupBy(
        "part.tree", "part.leaf", "slot"
    ).agg(*[F.sum(f"part.{c}").alias(c) for c in ("n", "total", "squares")])


def better_slots(
    model, trees: dict, rows: DataFrame, label: str, slots: str, kept: set,
) -> set:
    """Left-out slots that would split a node of the model's trees at least as well as its split."""
    spark = rows.sparkSession
    # A few rows per leaf and code, which are read twice.
    sums = leaf_sums(model, trees, rows, label, slots).coalesce(SINGLE_SPLIT_TASKS).persist()
    try:
        leaves = {(r.tree, r.leaf): (r.n, r.total, r.squares)
                  for r in sums.where("slot = -1").collect()}
        under = []
        for tree, nodes in trees.items():
            for node, *both in sides(nodes, model.getMaxDepth()):
                parts = [[sum(x) for x in zip(*(leaves[tree, leaf] for leaf in side), strict=True)]
                         for side in both if side]
                n, total, squares = (sum(x) for x in zip(*parts, strict=True))
                gain = sum(t * t / m for m, t, _ in parts) - total * total / n
                least = max(gain - ROUNDING * squares, ROUNDING * squares)
                under += [(tree, leaf, node, n, total, least) for leaf in both[0] + both[1]]
        if not under:
            return set()
        names = ("tree", "leaf", "node", "n_node", "total_node", "least")
        places = spark.createDataFrame(pa.table(dict(zip(names, zip(*under), strict=True))))
        n, total = F.col("n"), F.col("total")
        n_rest, total_rest = F.col("n_node") - n, F.col("total_node") - total
        fewest = model.getMinInstancesPerNode()
        gains = sums.where(~F.col("slot").isin([-1, *kept])).join(
            F.broadcast(places), ["tree", "leaf"]
        ).groupBy("tree", "node", "slot", "n_node", "total_node", "least").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        ).where((n >= fewest) & (n_rest >= fewest)).withColumn(
            "gain", total * total / n + total_rest * total_rest / n_rest
            - F.col("total_node") * F.col("total_node") / F.col("n_node")
        ).where("gain >= least")
        best = Window.partitionBy("tree", "node").orderBy(F.desc("gain"), "slot")
        found = gains.withColumn("place", F.row_number().over(best)).where(F.col("place") <= PER_NODE)
        return {r.slot for r in found.select("slot").collect()}
    finally:
        sums.unpersist()
