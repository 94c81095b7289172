import random

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from arbora.functions.vectors import dense_vector
from arbora.learn import inspect
from arbora.learn.forest import (
    fit_boosted_regressor,
    fit_forest_classifier,
    fit_forest_regressor,
    last_stage,
    training_rows,
)
from arbora.learn.indexers import fit_slot_indexer, label_index_table, slot_category_table
from arbora.learn.metrics import accuracy, overall_precision, regression_summary, rmse, split_report
from arbora.plans.runs import forest_report

XS = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
YS = [1.0, 2.0, 3.0, 10.0, 11.0, 15.0]
CLS = [0.0, 0.0, 0.0, 1.0, 1.0, 1.0]


@pytest.fixture()
def six(spark):
    return spark.createDataFrame(
        [(x, y, c, Vectors.dense([x])) for x, y, c in zip(XS, YS, CLS)], ["x", "y", "cls", "features"]
    )


def test_metrics_on_five_pairs(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (1.0, 0.0), (2.0, 2.0), (0.5, 2.0)], "prediction double, label double")
    a = accuracy(df).first()
    assert (a.rows, a.correct) == (5, 3) and a.accuracy == pytest.approx(0.6) and a.test_error == pytest.approx(0.4)
    assert rmse(df).first().rmse == pytest.approx(0.806226, abs=1e-6)
    assert overall_precision(df).first().precision == pytest.approx(0.6)
    ev = MulticlassClassificationEvaluator(metricName="accuracy", labelCol="label")
    assert a.accuracy == pytest.approx(ev.evaluate(df))
    assert rmse(df).first().rmse == pytest.approx(RegressionEvaluator(metricName="rmse").evaluate(df))
    empty = df.where("false")
    assert accuracy(empty).first().accuracy is None and rmse(empty).first().rmse is None
    both = regression_summary(df).first()
    assert (both.rows, both.correct) == (5, 3)
    assert both.rmse == pytest.approx(rmse(df).first().rmse)
    assert both.precision == pytest.approx(overall_precision(df).first().precision)
    none = regression_summary(empty).first()
    assert none.rows == 0 and none.rmse is None and none.precision is None
    rep = {r.split: (r.rows, r.metric) for r in split_report(df.withColumn("split", F.lit("test"))).collect()}
    assert rep["train"] == (0, None) and rep["test"][0] == 5


def test_one_tree_classifier_and_regressor(spark, six, scratch):
    opts = dict(num_trees=1, max_depth=1, feature_subset="all", bootstrap=False, seed=1)
    clf = fit_forest_classifier(six.withColumn("label", F.col("cls")), max_categories=2, **opts)
    forest = last_stage(clf)
    path = inspect.save_model(forest, f"{scratch}/clf")
    nodes = inspect.model_nodes(spark, path).orderBy("node_id").collect()
    assert len(nodes) == 3
    root = [n for n in nodes if n.left_child >= 0][0]
    assert root.threshold == 3.5 and root.feature == 0 and root.categories is None and root.gain > 0
    assert root.rows == sum(n.rows for n in nodes if n.left_child < 0)
    imp = inspect.feature_importance(inspect.model_nodes(spark, path)).collect()
    assert [(r.tree_id, r.feature, r.importance) for r in imp] == [(0, 0, 1.0)]
    reg = fit_forest_regressor(six.withColumn("label", F.col("y")), max_categories=None, **opts)
    pred = [r.prediction for r in reg.transform(six.withColumn("label", F.col("y"))).orderBy("x").collect()]
    assert pred == pytest.approx([2, 2, 2, 12, 12, 12])


def test_two_boosting_rounds(spark, six, scratch):
    model = fit_boosted_regressor(six.withColumn("label", F.col("y")), rounds=2, max_depth=1, step_size=0.1)
    pred = [r.prediction for r in model.transform(six.withColumn("label", F.col("y"))).orderBy("x").collect()]
    assert pred == pytest.approx([1.88, 1.88, 1.88, 11.88, 11.88, 12.6])
    path = inspect.save_model(model, f"{scratch}/gbt")
    summary = {r.tree_id: (r.weight, r.nodes) for r in inspect.tree_summary(spark, path).collect()}
    assert summary == {0: (1.0, 3), 1: (0.1, 3)}
    second = [n for n in inspect.model_nodes(spark, path).collect() if n.tree_id == 1 and n.left_child >= 0][0]
    assert second.threshold == 5.5
    losses = model.evaluateEachIteration(six.withColumn("label", F.col("y")), "squared")
    assert losses[-1] ** 0.5 == pytest.approx(1.420798, abs=1e-6)


def test_importances_match_mllib(spark, sf001, scratch):
    from arbora.plans.svm import parse_svm_lines

    ex = parse_svm_lines(spark, sf001)
    model = fit_forest_classifier(ex, max_categories=4, num_trees=5, max_depth=4, seed=5)
    forest = last_stage(model)
    path = inspect.save_model(forest, f"{scratch}/rf")
    ours = {(r.tree_id, r.feature): r.importance for r in inspect.feature_importance(inspect.model_nodes(spark, path)).collect()}
    for t, tree in enumerate(forest.trees):
        fi = tree.featureImportances
        for f, v in zip(fi.indices, fi.values):
            assert ours[(t, int(f))] == pytest.approx(v, rel=1e-9)
        assert sum(v for (tt, _), v in ours.items() if tt == t) == pytest.approx(1.0)
    nodes = inspect.model_nodes(spark, path)
    sizes = {r.tree_id: r["count"] for r in nodes.groupBy("tree_id").count().collect()}
    assert sizes == {t: tree.numNodes for t, tree in enumerate(forest.trees)}


def test_indexer_tables(spark):
    df = spark.createDataFrame([(2.0,), (10.0,), (1.0,), (1.0,)], "label double")
    got = [(r.label, r.rows, r.label_index) for r in label_index_table(df, "label").orderBy("label_index").collect()]
    assert got == [("1.0", 2, 0.0), ("10.0", 1, 1.0), ("2.0", 1, 2.0)]
    vecs = [[-1, 5, 1], [0, 7, 2], [3, 5, 3], [3, 7, 4], [0, 5, 5]]
    vdf = spark.createDataFrame([(Vectors.dense([float(x) for x in v]),) for v in vecs], ["features"])
    table = {(r.slot, r.value): r.code for r in slot_category_table(spark, fit_slot_indexer(vdf, 4)).collect()}
    assert table == {(0, 0.0): 0, (0, -1.0): 1, (0, 3.0): 2, (1, 5.0): 0, (1, 7.0): 1}


def test_training_rows_do_not_depend_on_partitions_or_ties(spark):
    # Every id is there twice, with different values.
    df = spark.range(4000).select((F.col("id") % 2000).alias("id"), F.col("id").cast("double").alias("value"))
    first = training_rows(df.repartition(3), "id")
    second = training_rows(df.repartition(7, "value"), "id")
    assert first.rdd.getNumPartitions() == second.rdd.getNumPartitions() == 8
    assert first.rdd.glom().collect() == second.rdd.glom().collect()


def walk(tree, features):
    """Leaf prediction of one tree for one feature vector, from node rows."""
    children = {c for n in tree.values() for c in (n.left_child, n.right_child) if c >= 0}
    node = tree[next(i for i in tree if i not in children)]
    while node.left_child >= 0:
        x = features[node.feature]
        left = x in node.categories if node.categories is not None else x <= node.threshold
        node = tree[node.left_child if left else node.right_child]
    return node.prediction


def test_scores_equal_a_walk_of_the_node_table(spark, scratch):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        kind, a, b = rng.randint(0, 3), rng.uniform(-5, 5), rng.uniform(0, 1)
        rows.append((i, kind * 2.0 + (a > 1.0) * 3.0 + b + rng.gauss(0, 0.3), Vectors.dense([float(kind), a, b])))
    df = spark.createDataFrame(rows, ["id", "label", "features"])
    forest = fit_forest_regressor(df, max_categories=4, num_trees=5, max_depth=4, seed=5)
    trees = {}
    for n in inspect.model_nodes(spark, inspect.save_model(last_stage(forest), f"{scratch}/rf")).collect():
        trees.setdefault(n.tree_id, {})[n.node_id] = n
    assert any(n.categories is not None for t in trees.values() for n in t.values())
    for r in forest.transform(df).collect():
        walked = sum(walk(t, r.indexed_features) for t in trees.values()) / len(trees)
        assert r.prediction == pytest.approx(walked, abs=1e-9)
    boosted = fit_boosted_regressor(df, rounds=4, max_depth=3)
    path = inspect.save_model(boosted, f"{scratch}/gbt")
    weights = {r.tree_id: r.weight for r in inspect.tree_weights(spark, path).collect()}
    trees = {}
    for n in inspect.model_nodes(spark, path).collect():
        trees.setdefault(n.tree_id, {})[n.node_id] = n
    for r in boosted.transform(df).collect():
        walked = sum(weights[i] * walk(t, r.features) for i, t in trees.items())
        assert r.prediction == pytest.approx(walked, abs=1e-9)


def test_seeded_fits_repeat_on_fresh_layouts(spark):
    rng = random.Random(4)
    rows = [(i, rng.uniform(0, 10), Vectors.dense([rng.uniform(0, 1), rng.uniform(-1, 1)])) for i in range(600)]
    df = spark.createDataFrame(rows, ["id", "label", "features"]).coalesce(1)
    # The same rows arrive in opposite orders; the fitted forests must agree.
    ascending = training_rows(df.sortWithinPartitions("id"), "id")
    descending = training_rows(df.sortWithinPartitions(F.desc("id")), "id")
    first = fit_forest_regressor(ascending, max_categories=None, num_trees=4, seed=9)
    second = fit_forest_regressor(descending, max_categories=None, num_trees=4, seed=9)
    a = [r.prediction for r in first.transform(df).orderBy("id").collect()]
    b = [r.prediction for r in second.transform(df).orderBy("id").collect()]
    assert a == b


def test_forest_report_takes_any_tables(spark):
    # Labels follow the first slot; the test table brings one value that training lacks.
    rows = lambda n: [(float(i % 2), Vectors.dense(i % 2, i % 7)) for i in range(n)]
    table = lambda data: spark.createDataFrame(data, ["label", "features"])
    train, test = table(rows(80)), table([*rows(20), (1.0, Vectors.dense(1, 99))])
    options = dict(num_trees=3, max_depth=3, max_bins=16, seed=1)
    found = {r.split: r for r in forest_report(train, test, "classification", **options).collect()}
    assert (found["train"].rows, found["test"].rows) == (80, 21)
    assert found["train"].metric == 1.0 and found["test"].metric > 0.9
    found = {r.split: r for r in forest_report(train, test, "regression", **options).collect()}
    assert found["test"].metric_name == "rmse" and found["test"].metric < 0.3
    with pytest.raises(ValueError):
        forest_report(train, test, "clustering", **options)


def test_boosted_trees_equal_those_of_mllib(spark):
    # So many rows that the bins are placed by a sample. The third slot never splits.
    rng = random.Random(3)
    rows = []
    for i in range(15_000):
        a, b = rng.uniform(-5, 5), float(rng.randint(0, 9))
        rows.append((a * b + (b > 4) * 3 + rng.gauss(0, 1), Vectors.dense([a, b, 7.0]) if i % 2 else Vectors.sparse(3, [0, 1, 2], [a, b, 7.0])))
    df = spark.createDataFrame(rows, ["label", "features"])
    ours = fit_boosted_regressor(df, rounds=7, max_depth=4)
    theirs = GBTRegressor(maxIter=7, maxDepth=4, stepSize=0.1, seed=123).fit(df)
    assert [t.numNodes for t in ours.trees] == [t.numNodes for t in theirs.trees]
    assert ours.treeWeights == theirs.treeWeights and ours.numFeatures == theirs.numFeatures == 3
    assert ours.featureImportances.toArray() == pytest.approx(theirs.featureImportances.toArray())
    both = theirs.transform(ours.transform(df).withColumnRenamed("prediction", "own"))
    assert both.where("abs(own - prediction) > 1e-9").count() == 0


def test_boosting_refuses_rows_it_cannot_use(spark):
    table = lambda *rows: spark.createDataFrame(rows, "label double, x double").select("label", dense_vector("x").alias("features"))
    constant = fit_boosted_regressor(table((2.5, 1.0), (2.5, 2.0)), rounds=2)
    assert [t.numNodes for t in constant.trees] == [1, 1] and constant.predict(Vectors.dense([9.0])) == 2.5
    for broken in (table((1.0, 1.0)).where("false"), table((None, 1.0)), table((1.0, float("nan")))):
        with pytest.raises(Exception, match="no rows|must be numbers"):
            fit_boosted_regressor(broken, rounds=2)


def test_boosting_does_not_convert_rows_again_in_each_pass(spark):
    """All passes over the rows read the blocks that were made once."""
    made = spark.sparkContext.accumulator(0)

    def count(x):
        made.add(1)
        return x

    df = spark.range(1000).select(F.col("id").cast("double").alias("label"), F.udf(count, "double")(F.col("id").cast("double")).alias("x"))
    fit_boosted_regressor(df.select("label", dense_vector("x").alias("features")), rounds=7, max_depth=3)
    assert made.value <= 3 * 1000
