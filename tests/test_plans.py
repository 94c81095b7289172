"""Job-level checks at sf0.01: brute-force versions of the parsers and
validators, and the quality laws of the trained models."""

import math
import re
from collections import Counter

import duckdb
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from arbora.plans import parcels, ratings, runs, subscribers, svm
from arbora.streaming import jobs as streams
from arbora.workspace import save_whole

EDGE = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")
NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def table(folder, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")


def brute_svm(rows):
    out = {}
    for line_id, line in rows:
        t = EDGE.sub("", line)
        if not t or t.startswith("#"):
            continue
        tokens = t.split()
        out[line_id] = (float(tokens[0]), {int(k) - 1: float(v) for k, v in (x.split(":") for x in tokens[1:])})
    return out


def test_parse_and_check_svm_lines(spark, sf001):
    rows = table(sf001, "svm_lines").fetchall()
    expected = brute_svm(rows)
    got = {r.line_id: r for r in svm.parse_svm_lines(spark, sf001).collect()}
    width = max(max(f, default=-1) for _, f in expected.values()) + 1
    assert set(got) == set(expected)
    for k, (label, feats) in expected.items():
        assert got[k].label == label and got[k].features.size == width
        assert {i: got[k].features[i] for i in range(width) if got[k].features[i] != 0} == {
            i: v for i, v in feats.items() if v != 0}
    c = svm.check_svm_lines(spark, sf001).first()
    kept = [line for lid, line in rows if lid in expected]
    assert (c.lines, c.examples, c.skipped, c.width) == (len(rows), len(expected), len(rows) - len(expected), width)
    assert c.labels == len({label for label, _ in expected.values()})
    assert c.explicit_zeros == sum(1 for _, f in expected.values() for v in f.values() if v == 0)
    assert c.repeated_lines == len(kept) - len(set(kept))


def test_parse_and_check_rating_lines(spark, sf001):
    rows = sorted(table(sf001, "rating_lines").fetchall())
    header = rows[0][2]
    width = len(header.split(",")) - 1
    got = {r.line_id: r for r in ratings.parse_rating_lines(spark, sf001).collect()}
    data = [(lid, line) for lid, _, line in rows if line != header]
    assert set(got) == {lid for lid, _ in data}
    for lid, line in data:
        fields = EDGE.sub("", line).split(",")
        while fields and fields[-1] == "":
            fields.pop()
        label = float(EDGE.sub("", fields[width]))
        feats = {i: float(EDGE.sub("", f)) for i, f in enumerate(fields[:width]) if EDGE.sub("", f) != ""}
        assert got[lid].label == label
        vec = got[lid].features
        assert dict(zip(vec.indices.tolist(), vec.values.tolist())) == feats
    check = {r.file_name: r for r in ratings.check_rating_lines(spark, sf001).collect()}
    per_file = Counter(f for _, f, _ in rows)
    for f, n in per_file.items():
        assert check[f].lines == n
        assert check[f].header_lines == sum(1 for _, ff, line in rows if ff == f and line == header)
        assert check[f].bad_lines == 0


def test_index_svm_features_codes(spark, sf001):
    expected = brute_svm(table(sf001, "svm_lines").fetchall())
    width = max(max(f, default=-1) for _, f in expected.values()) + 1
    values = {s: set() for s in range(width)}
    for _, feats in expected.values():
        for s in range(width):
            values[s].add(feats.get(s, 0.0))
    want = {}
    for s, vs in values.items():
        if len(vs) <= 4:
            order = ([0.0] if 0.0 in vs else []) + sorted(v for v in vs if v != 0.0)
            want.update({(s, v): i for i, v in enumerate(order)})
    got = {(r.slot, r.value): r.code for r in svm.index_svm_features(spark, sf001).collect()}
    assert got == want


def test_approximate_statistics(spark, sf001):
    exact = {r.column_name: r.distinct_values - (1 if r.has_null else 0)
             for r in subscribers.subscriber_cardinality(spark, sf001).collect()}
    for r in subscribers.approx_subscriber_cardinality(spark, sf001).collect():
        if exact[r.column_name] == 0:
            assert r.estimate == 0
        else:
            assert abs(r.estimate - exact[r.column_name]) <= 0.05 * exact[r.column_name]
    props = table(sf001, "parcel_properties").fetchall()
    cols = [c for c in table(sf001, "parcel_properties").columns]
    edges = parcels.numeric_bin_edges(spark, sf001).collect()
    for e in edges:
        i = cols.index(e.column_name)
        nums = [float(EDGE.sub("", v)) for v in (r[i] for r in props) if v is not None and NUM.fullmatch(EDGE.sub("", v))]
        below = sum(1 for v in nums if v < e.edge)
        at_or_below = sum(1 for v in nums if v <= e.edge)
        target = e.bin / 32 * len(nums)
        assert below - 0.01 * len(nums) <= target <= at_or_below + 0.01 * len(nums)


def test_check_forest_settings(spark, sf001):
    got = {r.run_id: (r.algo, r.valid, r.reason) for r in runs.check_forest_settings(spark, sf001).collect()}
    assert got[107] == ("clustering", False, "unknown algo")
    assert got[108][2] == "frac_test out of range"
    assert got[109][2] == "max_bins too small"
    assert got[112][2] == "max_depth out of range"
    assert got[110] == ("classification", True, None)
    assert all(v[1] for k, v in got.items() if k not in (107, 108, 109, 112))


def test_svm_forests_beat_baselines(spark, sf001):
    test = svm.classify_svm_lines(spark, sf001).collect()
    assert {r.predicted_label for r in test} <= {"0.0", "1.0"}
    acc = sum(float(r.predicted_label) == r.label for r in test) / len(test)
    majority = max(Counter(r.label for r in test).values()) / len(test)
    assert acc > majority
    imp = svm.classify_svm_importance(spark, sf001).groupBy("tree_id").agg(F.sum("importance").alias("s")).collect()
    assert len(imp) == 10 and all(abs(r.s - 1) < 1e-9 for r in imp)
    reg = svm.regress_svm_lines(spark, sf001).collect()
    ex = svm.split_examples(spark, sf001)
    train_labels = [r.label for r in ex.where("split = 'train'").select("label").collect()]
    mean = sum(train_labels) / len(train_labels)
    err = math.sqrt(sum((r.prediction - r.label) ** 2 for r in reg) / len(reg))
    base = math.sqrt(sum((mean - r.label) ** 2 for r in reg) / len(reg))
    assert err < base
    assert all(min(train_labels) <= r.prediction <= max(train_labels) for r in reg)


def test_rating_forest_laws(spark, sf001):
    test = subscribers.rate_subscribers(spark, sf001).collect()
    acc = sum(r.rating == r.predicted_rating for r in test) / len(test)
    assert acc > max(Counter(r.rating for r in test).values()) / len(test)
    report = {r.split: r for r in subscribers.rating_train_test_report(spark, sf001).collect()}
    assert report["test"].rows == len(test) and report["test"].accuracy == pytest.approx(acc)
    conf = subscribers.rating_confusion_matrix(spark, sf001).collect()
    assert sum(r.rows for r in conf) == len(test)
    nodes = subscribers.rating_forest_nodes(spark, sf001).collect()
    by_id = {(n.tree_id, n.node_id): n for n in nodes}
    for n in nodes:
        if n.left_child >= 0:
            kids = by_id[(n.tree_id, n.left_child)], by_id[(n.tree_id, n.right_child)]
            assert n.rows == kids[0].rows + kids[1].rows and n.feature is not None
        else:
            assert n.feature is None and n.gain is None and 0 <= n.prediction <= 6
    summary = subscribers.rating_tree_summary(spark, sf001).collect()
    assert len(summary) == 10 and all(r.weight == 1.0 and r.nodes % 2 == 1 and r.nodes <= 63 for r in summary)
    assert all(r.total_nodes == len(nodes) for r in summary)


def test_unrated_subscribers_scored_once(spark, sf001):
    got = subscribers.score_unrated_subscribers(spark, sf001).collect()
    unrated = {r[0] for r in duckdb.sql(
        f"SELECT cust_id FROM read_parquet('{sf001}/subscribers.parquet') WHERE rating IS NULL").fetchall()}
    assert Counter(r.cust_id for r in got) == Counter(unrated)
    assert {r.predicted_rating for r in got} <= {"A", "AA", "B", "BA", "CA", "DA", "GA"}


def test_parcel_forest_and_stream_scoring(spark, sf001):
    scored = parcels.parcel_forest_regressor(spark, sf001).collect()
    ex = parcels.split_examples(spark, sf001)
    mean = ex.where("split = 'train'").agg(F.avg("label")).first()[0]
    err = math.sqrt(sum((r.prediction - r.logerror) ** 2 for r in scored) / len(scored))
    assert err < math.sqrt(sum((mean - r.logerror) ** 2 for r in scored) / len(scored))
    streamed = streams.score_sales_stream(spark, sf001)
    assert streamed.count() == parcels.sales_with_properties(spark, sf001).count()


def test_forest_training_goes_on_after_a_stop(spark, scratch, monkeypatch):
    train = spark.createDataFrame([(float(i % 2), Vectors.dense(i % 2, i)) for i in range(40)], ["label", "features"]).coalesce(1)
    run = {"task": "regression", "num_trees": 3, "max_depth": 2, "max_bins": 32, "min_instances": 1, "min_info_gain": 0.0,
           "feature_subset": "auto", "checkpoint_interval": 1, "cache_node_ids": False}
    saves = []

    def stop_in_third_save(session, save, path):
        saves.append(path)
        if len(saves) == 3:
            save(f"{path}/copy-1")
            raise InterruptedError("stopped before the copy was complete")
        return save_whole(session, save, path)

    monkeypatch.setattr(runs, "save_whole", stop_in_third_save)
    with pytest.raises(InterruptedError):
        runs.train_in_parts(spark, train, run, f"{scratch}/forest")
    monkeypatch.undo()
    state = runs.train_in_parts(spark, train, run, f"{scratch}/forest")
    assert (state["resumed"], state["trained"]) == (1, 2)


def test_stream_job_called_again_repeats_nothing(spark, sf001, scratch):
    first = streams.parse_svm_stream(spark, sf001, f"{scratch}/lines").count()
    assert first == svm.parse_svm_lines(spark, sf001).count()
    assert streams.parse_svm_stream(spark, sf001, f"{scratch}/lines").count() == first


def test_property_cardinality_and_encoding(spark, sf001):
    props = table(sf001, "parcel_properties").df()
    expected = {c: int(props[c].nunique(dropna=False)) for c in props.columns if c != "parcelid"}
    got = {r.column_name: r for r in parcels.property_cardinality(spark, sf001).collect()}
    assert {c: r.distinct_values for c, r in got.items()} == expected
    assert all(r.encodable == (r.distinct_values <= 100) for r in got.values())
    assert all(r.has_null == bool(props[c].isna().any()) for c, r in got.items())
    summary = {r.column_name: r for r in parcels.encode_properties(spark, sf001).collect()}
    assert list(summary) == list(props.columns)
    assert not summary["parcelid"].encoded and summary["parcelid"].distinct_values is None
    for c, r in got.items():
        assert summary[c].encoded == r.encodable
        if r.encodable:
            assert summary[c].distinct_values == r.distinct_values
            assert summary[c].codes == r.distinct_values - int(r.has_null)


def test_rating_lines_forest_nodes(spark, sf001):
    nodes = ratings.rating_lines_forest_nodes(spark, sf001).collect()
    by_id = {(n.tree_id, n.node_id): n for n in nodes}
    assert sorted({n.tree_id for n in nodes}) == list(range(10))
    for n in nodes:
        if n.left_child >= 0:
            kids = by_id[(n.tree_id, n.left_child)], by_id[(n.tree_id, n.right_child)]
            assert n.rows == kids[0].rows + kids[1].rows and n.feature is not None
        else:
            assert n.feature is None and n.gain is None
    per_tree = Counter(n.tree_id for n in nodes)
    assert all(k % 2 == 1 and k <= 63 for k in per_tree.values())
