from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from helpers import normalized
from listing_forecast.constants import CATEGORICAL, NUMERIC_NO_VIEWS, NUMERIC_WITH_VIEWS
from listing_forecast.operators.features import (
    category_index, fit_encoding, one_hot_layout, vector_parts, with_random_side,
)
from listing_forecast.operators.models import (
    BoostedSettings, FeatureSpec, ForestSettings, check_columns, feature_importance, feature_names,
    fit_model, fit_single_split, load_model, regressor, save_model, score, staged_predictions,
    tree_nodes, tree_weights,
)
from listing_forecast.operators.wide_trees import fit_on_needed_slots
from listing_forecast.plans import modeling
from listing_forecast.plans.tables import ListingTables, boosted_heldout_rows, held_out_side, training_side

SPEC = FeatureSpec(categorical=CATEGORICAL, numeric=NUMERIC_WITH_VIEWS)


def _rows(spark, n=400):
    """Made-up listings: days depend on the market and the price, with odd codes mixed in."""
    data = []
    for i in range(n):
        dma = ["611O", "501O", "502O", ""][i % 4]
        price = 5000.0 + (i * 37) % 20000
        days = (20.0 if dma == "611O" else 60.0) + price / 1000.0
        data.append((f"V{i % 150}", dma, f"2003{i % 3}O", f"300{i % 5}O", f"20{10 + i % 6}O",
                     f"400{i % 7}O", float(i % 90) * 1000.0, price, float(i % 30),
                     float(i % 50), days))
    return spark.createDataFrame(
        data,
        "vehicle_id string, dma_code string, make_id string, make_model_id string, "
        "model_year string, trim_id string, mileage double, price double, photo_count double, "
        "vdp_views double, days double",
    )


def test_category_index_orders_by_count_then_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "dma_code string")
    idx = {r["value"]: r["index"] for r in category_index(df, ["dma_code"]).collect()}
    assert idx == {"c": 0, "a": 1, "b": 2}
    layout = {r["value"]: (r["slot"], r["width"]) for r in one_hot_layout(category_index(df, ["dma_code"])).collect()}
    assert layout == {"c": (0, 2), "a": (1, 2), "b": (None, 2)}


def test_one_hot_drops_the_last_value_and_zeroes_unseen(spark):
    train = spark.createDataFrame([("c", 1.0), ("a", 1.0), ("b", 1.0), ("c", 1.0)], "dma_code string, x double")
    stages = fit_encoding(train, ["dma_code"], ["x"])
    score_rows = spark.createDataFrame([("c", 0.0), ("a", 0.0), ("b", 0.0), ("z", 0.0)], "dma_code string, x double")
    out = score_rows
    for s in stages:
        out = s.transform(out)
    parts = {r["dma_code"]: (r["size"], list(r["indices"])) for r in vector_parts(out.select("dma_code", "features")).collect()}
    assert parts == {"c": (3, [0]), "a": (3, [1]), "b": (3, []), "z": (3, [])}


def test_model_scores_unseen_values_and_round_trips(spark, scratch_dir):
    rows = _rows(spark)
    model = fit_model(rows, SPEC, BoostedSettings(max_iter=3, max_depth=2, step_size=0.1))
    odd = spark.createDataFrame(
        [("NEW", "999O", "29999O", "39999O", "2099O", "49999O", 1.0, 2.0, 3.0, 4.0, 30.0)],
        rows.schema,
    )
    scored = score(model, rows.unionByName(odd), keep=["vehicle_id"])
    assert scored.count() == rows.count() + 1
    path = f"{scratch_dir}/model"
    save_model(model, path)
    again = load_model(path)
    a = {r["vehicle_id"] + str(i): r["prediction"] for i, r in enumerate(score(model, rows, ["vehicle_id"]).collect())}
    b = {r["vehicle_id"] + str(i): r["prediction"] for i, r in enumerate(score(again, rows, ["vehicle_id"]).collect())}
    assert a == b
    save_model(model, path)  # a second save replaces the first


def test_single_row_scores_like_the_batch(spark):
    rows = _rows(spark)
    model = fit_model(rows, SPEC, ForestSettings(num_trees=3, max_depth=3))
    batch = score(model, rows, keep=["vehicle_id", "price", "mileage"]).collect()
    first = batch[0]
    alone = score(model, rows.where((F.col("price") == first["price"]) & (F.col("mileage") == first["mileage"])
                                    & (F.col("vehicle_id") == first["vehicle_id"])).limit(1),
                  keep=["vehicle_id"]).first()
    assert alone["prediction"] == pytest.approx(first["prediction"])


def test_missing_model_column_is_named(spark):
    rows = _rows(spark)
    model = fit_model(rows, SPEC, BoostedSettings(max_iter=2, max_depth=2))
    with pytest.raises(ValueError, match="vdp_views"):
        check_columns(model, rows.drop("vdp_views"))
    no_views = fit_model(rows, FeatureSpec(numeric=NUMERIC_NO_VIEWS), BoostedSettings(max_iter=2, max_depth=2))
    check_columns(no_views, rows.drop("vdp_views"))


def test_boosted_weights_and_staged_predictions(spark):
    rows = _rows(spark)
    model = fit_model(rows, SPEC, BoostedSettings(max_iter=5, max_depth=3, step_size=0.001))
    assert tree_weights(model) == [1.0, 0.001, 0.001, 0.001, 0.001]
    staged = staged_predictions(model, rows, keep=["vehicle_id"]).collect()
    full = score(model, rows, keep=["vehicle_id"]).collect()
    for s, f in zip(staged, full):
        assert s["pred_5"] == pytest.approx(f["prediction"])


def _walk(nodes, features):
    by_id = {n["node_id"]: n for n in nodes}
    node = by_id[0]
    while node["feature"] is not None:
        value = features[node["feature"]]
        node = by_id[node["left_id"] if value <= node["threshold"] else node["right_id"]]
    return node["prediction"]


@pytest.mark.parametrize("settings", [BoostedSettings(max_iter=3, max_depth=3, step_size=0.1),
                                      ForestSettings(num_trees=3, max_depth=3)])
def test_tree_dump_reproduces_predictions(spark, scratch_dir, settings):
    rows = _rows(spark)
    model = fit_model(rows, SPEC, settings)
    path = f"{scratch_dir}/model"
    save_model(model, path)
    nodes = tree_nodes(spark, path).collect()
    names = feature_names(model)
    trees = {}
    for n in nodes:
        trees.setdefault(n["tree_id"], []).append(n)
    weights = {n["tree_id"]: n["tree_weight"] for n in nodes}
    for r in score(model, rows, keep=list(rows.columns)).limit(40).collect():
        feats = {name: 0.0 for name in names}
        for c in CATEGORICAL:
            if f"{c}={r[c]}" in feats:
                feats[f"{c}={r[c]}"] = 1.0
        for c in NUMERIC_WITH_VIEWS:
            feats[c] = r[c]
        total = sum(weights[t] * _walk(ns, feats) for t, ns in trees.items())
        assert total == pytest.approx(r["prediction"])


def test_boosted_preset_beats_the_mean_on_held_out_rows(spark, sf_small):
    scored = modeling.fit_boosted_model(spark, sf_small)
    m = scored.agg(F.avg((F.col("days") - F.col("prediction")) ** 2).alias("mse"),
                   F.var_pop("days").alias("var")).first()
    assert 1 - m["mse"] / m["var"] > 0


def test_forest_predictions_stay_within_training_labels(spark, sf_small):
    t = ListingTables(spark, sf_small)
    from listing_forecast.plans.tables import forest_rows
    rows = forest_rows(t)
    lo, hi = training_side(rows).agg(F.min("days"), F.max("days")).first()
    pred = modeling.fit_forest_model(spark, sf_small)
    plo, phi = pred.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= plo and phi <= hi
    assert pred.count() == held_out_side(rows).count()


def test_heldout_rows_never_train(spark, sf_small):
    rows = boosted_heldout_rows(ListingTables(spark, sf_small))
    train_ids = {r[0] for r in training_side(rows).select("vehicle_id").distinct().collect()}
    test_ids = {r[0] for r in held_out_side(rows).select("vehicle_id").distinct().collect()}
    assert not train_ids & test_ids


def test_indexed_encoding_trains_scores_and_dumps(spark, scratch_dir):
    rows = _rows(spark)
    spec = FeatureSpec(categorical=CATEGORICAL, numeric=NUMERIC_WITH_VIEWS, encoding="indexed")
    model = fit_model(rows, spec, BoostedSettings(max_iter=3, max_depth=3, step_size=0.1))
    assert model.stages[-1].numFeatures == len(CATEGORICAL) + len(NUMERIC_WITH_VIEWS)
    odd = spark.createDataFrame(
        [("NEW", "999O", "29999O", "39999O", "2099O", "49999O", 1.0, 2.0, 3.0, 4.0, 30.0)],
        rows.schema,
    )
    assert score(model, rows.unionByName(odd), keep=["vehicle_id"]).count() == rows.count() + 1
    path = f"{scratch_dir}/indexed"
    save_model(model, path)
    nodes = tree_nodes(spark, path).collect()
    split_names = [n["feature"] for n in nodes if n["feature"] is not None]
    assert split_names
    assert all(n["threshold"] is None for n in nodes if n["feature"] and " in {" in n["feature"])


def test_importance_agrees_with_the_tree_dump(spark, scratch_dir):
    path = f"{scratch_dir}/importance"
    model = fit_model(_rows(spark), FeatureSpec(), BoostedSettings(max_iter=1))
    save_model(model, path)
    found = {r["feature"]: r for r in feature_importance(spark, path).collect()}
    assert set(found) == {*CATEGORICAL, *NUMERIC_WITH_VIEWS}
    splits = Counter(n["feature"].split("=")[0] for n in tree_nodes(spark, path).collect()
                     if n["feature"] is not None)
    assert {k: r["n_splits"] for k, r in found.items() if r["n_splits"]} == splits
    # With a single tree, Spark's own importances are the same shares, slot by slot.
    own = Counter()
    for name, share in zip(feature_names(model), model.stages[-1].featureImportances.toArray()):
        own[name.split("=")[0]] += share
    for name, row in found.items():
        assert abs(row["importance"] - own[name]) < 1e-9


def _rows_of_many_codes(spark):
    # Made-up rows: single models, makes and trims sell slowly; each model belongs to one make.
    return spark.range(12_000).selectExpr(
        "concat(id % 7, 'O') AS dma_code", "concat(id % 300 div 6, 'O') AS make_id",
        "concat(id % 300, 'O') AS make_model_id", "concat(2010 + id % 5, 'O') AS model_year",
        "concat(id % 211, 'O') AS trim_id", "cast(id * 37 % 1009 AS double) AS mileage",
        "cast(id * 91 % 2003 AS double) AS price", "1.0D AS photo_count", "2.0D AS vdp_views",
        "10 + id % 13 + if(id % 300 IN (17, 18, 250), 90, 0) + if(id % 300 div 6 = 9, 60, 0)"
        " + if(id % 211 IN (3, 77) AND id % 7 = 2, 80, 0) + cast(id * 91 % 2003 AS double) / 400 AS days",
    ).repartition(3, "price").persist()


def test_trees_over_many_codes_train_without_a_vector_of_all_features(spark):
    """Training rows hold the numbers and the slots they set; only rows to be scored are encoded."""
    rows = spark.createDataFrame(
        [([i % 3], 7.0, 50.0 if i % 3 == 1 else 10.0) for i in range(30)],
        "slots array<int>, price double, days double")
    stages = fit_on_needed_slots(regressor(BoostedSettings()), rows, "slots", {3: "price"}, {3})
    encoded = spark.createDataFrame(
        [(i, Vectors.sparse(4, {i: 1.0, 3: 7.0})) for i in range(3)], ["slot", "features"])
    scored = PipelineModel(stages=stages).transform(encoded).orderBy("slot").collect()
    assert [r.prediction for r in scored] == pytest.approx([10.0, 50.0, 10.0])


@pytest.mark.parametrize("settings", [BoostedSettings(), BoostedSettings(max_depth=4, step_size=0.1)])
def test_boosted_trees_over_many_codes_are_those_of_all_slots(spark, scratch_dir, settings):
    rows = _rows_of_many_codes(spark)
    model = fit_model(rows, FeatureSpec(), settings)
    assert model.stages[-1].numFeatures < 200
    stages = fit_encoding(rows, CATEGORICAL, NUMERIC_WITH_VIEWS)
    encoded = PipelineModel(stages=stages).transform(rows)
    every = PipelineModel(stages=[*stages, regressor(settings).fit(encoded)])
    assert every.stages[-1].numFeatures > 500
    dumps = []
    for name, fitted in (("needed", model), ("every", every)):
        save_model(fitted, f"{scratch_dir}/{name}")
        dumps.append((normalized(tree_nodes(spark, f"{scratch_dir}/{name}").collect()),
                      normalized(feature_importance(spark, f"{scratch_dir}/{name}").collect())))
    assert dumps[0] == dumps[1]
    assert len({n[3] for n in dumps[0][0] if n[3]}) > 3


def test_forest_over_many_codes_trains_on_few_slots(spark, scratch_dir):
    rows = _rows_of_many_codes(spark)
    model = fit_model(rows, FeatureSpec(), ForestSettings())
    names = feature_names(model)
    assert model.stages[-1].numFeatures == len(set(names)) < 250
    # The slow sellers among 500 codes are offered to the trees.
    assert {"make_model_id=17O", "make_model_id=18O", "make_model_id=250O"} <= set(names)
    path = f"{scratch_dir}/forest"
    save_model(model, path)
    nodes = tree_nodes(spark, path).collect()
    trees = [[n for n in nodes if n["tree_id"] == i] for i in range(3)]
    for r in score(model, rows, keep=rows.columns).where("mileage % 50 = 0").limit(60).collect():
        values = {name: r[name] if name in NUMERIC_WITH_VIEWS
                  else float(r[name.split("=")[0]] == name.split("=")[1]) for name in names}
        assert sum(_walk(tree, values) for tree in trees) / 3 == pytest.approx(r["prediction"])
    splits = Counter(n["feature"].split("=")[0] for n in nodes if n["feature"] is not None)
    found = feature_importance(spark, path).collect()
    assert {r["feature"]: r["n_splits"] for r in found} == {
        c: splits[c] for c in [*CATEGORICAL, *NUMERIC_WITH_VIEWS]}


def test_every_split_of_a_default_model_has_a_threshold(spark, scratch_dir):
    path = f"{scratch_dir}/default"
    save_model(fit_model(_rows(spark), FeatureSpec(), BoostedSettings(max_iter=2)), path)
    splits = [n for n in tree_nodes(spark, path).collect() if n["feature"] is not None]
    assert splits and all(n["threshold"] is not None for n in splits)


def test_single_split_finds_a_rare_value(spark):
    rows = spark.range(400_000).selectExpr(
        "cast(id < 20 as double) AS rare", "cast(if(id < 20, 90, 10) as double) AS days")
    tree = fit_single_split(rows, "rare", "days")
    assert [tree.predict(Vectors.dense(x)) for x in (0.0, 1.0)] == [10.0, 90.0]


def test_random_side_does_not_depend_on_partitions(spark):
    rows = spark.range(2000)
    one = with_random_side(rows.coalesce(1), 7, ["id"])
    many = with_random_side(rows.repartition(13), 7, ["id"])
    assert sorted(one.collect()) == sorted(many.collect())
    assert abs(one.where("side = 'train'").count() - 1400) < 100


def test_single_valued_columns_give_empty_one_hot_blocks(spark):
    # Made-up rows where every code column holds one value.
    rows = spark.createDataFrame(
        [("611O", "20032O", "30001O", "2014O", "40001O", float(i), float(i * 10), 1.0, 2.0,
          float(10 + i % 5)) for i in range(50)],
        "dma_code string, make_id string, make_model_id string, model_year string, "
        "trim_id string, mileage double, price double, photo_count double, vdp_views double, "
        "days double",
    )
    model = fit_model(rows, FeatureSpec(encoding="one_hot"), BoostedSettings(max_iter=2, max_depth=2))
    assert model.stages[-1].numFeatures == len(NUMERIC_WITH_VIEWS)
    assert score(model, rows, keep=["days"]).count() == 50
