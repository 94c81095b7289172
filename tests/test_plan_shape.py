"""Plan checks: no Python evaluation in the jobs, job counts that do not grow
with the number of columns, and results that do not depend on partitioning."""

import uuid

from pyspark.sql import functions as F

from arbora.operators import column_means, fit_dictionary, profile
from arbora.plans import parcels, ratings, subscribers, svm


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_without_python_evaluation(spark, sf001):
    frames = [
        parcels.parcel_examples(spark, sf001),
        parcels.fill_joined_with_property_means(spark, sf001),
        subscribers.encode_with_train_dictionary(spark, sf001),
        subscribers.subscriber_profile(spark, sf001),
        svm.parse_svm_lines(spark, sf001),
        ratings.parse_rating_lines(spark, sf001),
        ratings.check_rating_lines(spark, sf001),
    ]
    for df in frames:
        text = plan_text(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in text


def jobs_run_by(spark, action):
    group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setJobGroup(group, "count jobs")
    try:
        action()
    finally:
        sc.setJobGroup(None, None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_shuffles_do_not_grow_with_columns(spark, sf001):
    subs = subscribers.subscribers(spark, sf001)
    few, many = subs.columns[:5], subs.columns
    for op in (column_means, profile):
        small, large = (plan_text(op(subs.select(*names))).count("Exchange") for names in (few, many))
        assert 0 < large == small
    # Fitting runs at once. Adaptive execution may run a stage as a job of its own.
    small, large = (jobs_run_by(spark, lambda: fit_dictionary(subs.select(*names))) for names in (few, many))
    assert large <= small + 3


def test_dictionary_and_split_ignore_partitioning(spark, sf001):
    subs = subscribers.subscribers(spark, sf001)
    shuffled = subs.repartition(13, F.col("rev_mean"))
    assert fit_dictionary(subs).values == fit_dictionary(shuffled).values
    a = subscribers.split_subscribers(spark, sf001)
    from arbora.operators import with_split

    b = with_split(shuffled.select("cust_id"), ["cust_id"], seed=123, train_fraction=0.7)
    assert sorted(a.collect()) == sorted(b.collect())
