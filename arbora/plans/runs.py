"""Configurable forest runs driven by the ``forest_runs`` settings table.

Each settings row names a task (classification or regression, any case), a
source table of examples (``svm_lines`` or ``rating_lines``), an optional
separate test table, tree parameters and a holdout fraction. Rows are
validated first; each valid run trains one forest whose indexers are fitted
on its training rows (unseen values kept as an extra category) and reports
its metric on training and test rows.

The settings table is a small control table (one row per run), so runs are
iterated on the driver; every fit and metric is a distributed Spark job.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arbora.functions.hashing import split_label
from arbora.functions.text import trim_control
from arbora.learn.forest import fit_forest_classifier, fit_forest_regressor, forest_options, training_rows
from arbora.learn.indexers import fit_label_indexer, fit_slot_indexer, max_slot_categories
from arbora.learn.metrics import split_report
from arbora.plans import ratings, svm
from arbora.plans import sqltext as sql
from arbora.sources.tables import read_table
from arbora.workspace import new_run_dir, save_whole, whole_copy

log = logging.getLogger(__name__)

SEED = 123
MAX_CATEGORIES = 10
MAX_DEPTH_LIMIT = 30
SOURCES = ("svm_lines", "rating_lines")
TASKS = ("classification", "regression")

_SVM_SLOTS = rf"""
(SELECT CAST(split_part(x, ':', 1) AS INTEGER) - 1 AS slot, CAST(split_part(x, ':', 2) AS DOUBLE) AS value, id
 FROM (SELECT line_id AS id, unnest(string_split_regex(t, '[\x00-\x20]+')[2:]) AS x
       FROM (SELECT line_id, {sql.trimmed('line')} AS t FROM svm_lines)
       WHERE t <> '' AND NOT starts_with(t, '#')))
"""
_SVM_EXAMPLES = rf"""
(SELECT count(*) FROM (SELECT {sql.trimmed('line')} AS t FROM svm_lines) WHERE t <> '' AND NOT starts_with(t, '#'))
"""
_RATING_SLOTS = rf"""
(SELECT pos - 1 AS slot, CAST({sql.trimmed('x')} AS DOUBLE) AS value, id
 FROM (SELECT id, unnest(feats) AS x, generate_subscripts(feats, 1) AS pos
       FROM (SELECT r.line_id AS id,
                    list_concat(f[1:w.width], f[w.width + 2:]) AS feats
             FROM (SELECT line_id, line,
                          string_split(regexp_replace({sql.trimmed('line')}, ',+$', ''), ',') AS f
                   FROM rating_lines) r
             CROSS JOIN (SELECT len(string_split(regexp_replace({sql.trimmed('line')}, ',+$', ''), ',')) - 1 AS width,
                                line AS header
                         FROM rating_lines ORDER BY line_id LIMIT 1) w
             WHERE r.line <> w.header))
 WHERE {sql.trimmed('x')} <> '')
"""
_RATING_EXAMPLES = """
(SELECT count(*) FROM rating_lines WHERE line <> (SELECT line FROM rating_lines ORDER BY line_id LIMIT 1))
"""


def _max_categories_sql(slots: str, examples: str, limit: int) -> str:
    """Largest distinct-value count among slots with at most ``limit`` values,
    an absent entry counting as 0.0."""
    return f"""(SELECT coalesce(max(k), 0) FROM (
        SELECT slot, count(DISTINCT value) + CASE WHEN count(DISTINCT id) < {examples}
                                                   AND count(*) FILTER (WHERE value = 0) = 0 THEN 1 ELSE 0 END AS k
        FROM {slots} GROUP BY slot) WHERE k <= {limit})"""


# Reference SQL for the settings check (tables as views under their names).
CHECK_FOREST_SETTINGS_SQL = f"""
WITH arity AS (
    SELECT 'svm_lines' AS src, {_max_categories_sql(_SVM_SLOTS, _SVM_EXAMPLES, MAX_CATEGORIES)} AS categories
    UNION ALL
    SELECT 'rating_lines', {_max_categories_sql(_RATING_SLOTS, _RATING_EXAMPLES, MAX_CATEGORIES)}),
checked AS (
    SELECT r.run_id, lower({sql.trimmed('r.algo')}) AS algo,
           CASE WHEN lower({sql.trimmed('r.algo')}) NOT IN ('classification', 'regression') THEN 'unknown algo'
                WHEN NOT (r.frac_test >= 0 AND r.frac_test < 1) THEN 'frac_test out of range'
                WHEN NOT (r.max_depth >= 0 AND r.max_depth <= {MAX_DEPTH_LIMIT}) THEN 'max_depth out of range'
                WHEN NOT (r.max_bins >= 2 AND r.max_bins >= coalesce(a.categories, 0)) THEN 'max_bins too small'
                WHEN NOT (r.source IN ('svm_lines', 'rating_lines')
                          AND (r.test_source IS NULL OR r.test_source IN ('svm_lines', 'rating_lines')))
                     THEN 'unknown source'
           END AS reason
    FROM forest_runs r LEFT JOIN arity a ON r.source = a.src)
SELECT run_id, algo, reason IS NULL AS valid, reason FROM checked
"""


def examples_of(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Labelled sparse examples ``(line_id, label, features)`` of a source table."""
    if source == "svm_lines":
        return svm.parse_svm_lines(spark, folder)
    if source == "rating_lines":
        return ratings.parse_rating_lines(spark, folder)
    raise ValueError(f"unknown source {source}")


def forest_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forest_runs")


def _task(c: str = "algo") -> Column:
    return F.lower(trim_control(c))


def check_forest_settings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run: normalised task, whether it is valid, and the first
    failed check as the reason (null when valid)."""
    runs = forest_runs(spark, folder)
    arity = [(s, max_slot_categories(examples_of(spark, folder, s), MAX_CATEGORIES)) for s in SOURCES]
    arities = spark.createDataFrame(arity, "arity_source string, categories int")
    known = F.col("source").isin(*SOURCES) & (F.col("test_source").isNull() | F.col("test_source").isin(*SOURCES))
    joined = runs.join(F.broadcast(arities), F.col("source") == F.col("arity_source"), "left")
    bins_ok = (F.col("max_bins") >= 2) & (F.col("max_bins") >= F.coalesce(F.col("categories"), F.lit(0)))
    reason = (
        F.when(~_task().isin(*TASKS), F.lit("unknown algo"))
        .when(~((F.col("frac_test") >= 0) & (F.col("frac_test") < 1)), F.lit("frac_test out of range"))
        .when(~((F.col("max_depth") >= 0) & (F.col("max_depth") <= MAX_DEPTH_LIMIT)), F.lit("max_depth out of range"))
        .when(~bins_ok, F.lit("max_bins too small"))
        .when(~known, F.lit("unknown source"))
    )
    return joined.select("run_id", _task().alias("algo"), reason.isNull().alias("valid"), reason.alias("reason"))


def valid_runs(spark: SparkSession, folder: str) -> list[Row]:
    """The valid settings rows (a control table of a few rows)."""
    checked = check_forest_settings(spark, folder).where("valid").select("run_id", F.col("algo").alias("task"))
    return forest_runs(spark, folder).join(checked, "run_id").orderBy("run_id").collect()


def _examples(spark: SparkSession, folder: str, runs: list[Row]) -> dict[str, DataFrame]:
    """The examples of every table that ``runs`` name, each parsed once."""
    names = sorted({r[c] for r in runs for c in ("source", "test_source") if r[c]})
    return {name: examples_of(spark, folder, name).checkpoint() for name in names}


def _parts(examples: dict[str, DataFrame], run: Row) -> tuple[DataFrame, DataFrame]:
    ex = examples[run["source"]]
    if run["test_source"]:
        return training_rows(ex, "line_id"), examples[run["test_source"]]
    parts = training_rows(ex.withColumn("split", split_label(SEED, 1.0 - run["frac_test"], "line_id")), "line_id")
    return parts.where(F.col("split") == "train").drop("split"), parts.where(F.col("split") == "test").drop("split")


def _options(run: Row) -> dict:
    return dict(
        num_trees=run["num_trees"],
        max_depth=run["max_depth"],
        max_bins=run["max_bins"],
        min_instances=run["min_instances"],
        min_info_gain=run["min_info_gain"],
        feature_subset=run["feature_subset"],
        checkpoint_interval=run["checkpoint_interval"],
        cache_node_ids=run["cache_node_ids"],
        seed=SEED,
    )


def forest_report(
    train: DataFrame, test: DataFrame, task: str, *, max_categories: int = MAX_CATEGORIES, **options
) -> DataFrame:
    """Train a forest on ``train`` and report ``(split, rows, metric_name, metric)``
    for both tables: accuracy for the task ``classification``, the root mean
    squared error for ``regression``. Both hold ``label`` and ``features``;
    ``options`` are those of ``arbora.learn.forest.forest_options``. Slot values
    and labels that only ``test`` holds count as one more category."""
    if task not in TASKS:
        raise ValueError(f"task must be one of {TASKS}")
    classification = task == "classification"
    fit = fit_forest_classifier if classification else fit_forest_regressor
    label, metric = ("indexed_label", "accuracy") if classification else ("label", "rmse")
    model = fit(train, max_categories=max_categories, handle_invalid="keep", **options)
    scored = [
        model.transform(part).select(F.lit(name).alias("split"), "prediction", label)
        for name, part in (("train", train), ("test", test))
    ]
    report = split_report(scored[0].unionByName(scored[1]), prediction="prediction", label=label, metric=metric)
    return report.select("split", "rows", F.lit(metric).alias("metric_name"), "metric")


def run_forest(examples: dict[str, DataFrame], run: Row) -> DataFrame:
    """Train one run's forest on its table of ``examples`` and report
    ``(run_id, split, rows, metric_name, metric)``."""
    report = forest_report(*_parts(examples, run), run["task"], **_options(run))
    return report.select(F.lit(run["run_id"]).cast("bigint").alias("run_id"), "*")


def run_forest_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Train one forest per valid settings row; training and test metric per run.
    With ``cache_node_ids`` set, MLlib checkpoints the node ids every
    ``checkpoint_interval`` iterations into the session's checkpoint folder."""
    runs = valid_runs(spark, folder)
    examples = _examples(spark, folder, runs)
    reports = [run_forest(examples, run) for run in runs]
    if not reports:
        return spark.createDataFrame([], "run_id bigint, split string, rows bigint, metric_name string, metric double")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------------------
# Resumable training: a forest grown in parts, each saved when it completes.


@dataclass
class PartPlan:
    index: int
    trees: int


def part_plan(num_trees: int, trees_per_part: int) -> list[PartPlan]:
    size = max(1, trees_per_part)
    return [PartPlan(i, min(size, num_trees - start)) for i, start in enumerate(range(0, num_trees, size))]


def train_in_parts(
    spark: SparkSession, train: DataFrame, run: Row, state_dir: str
) -> dict:
    """Grow ``num_trees`` trees in parts of ``checkpoint_interval`` trees. Each
    finished part (and the indexers, fitted first) is saved under
    ``state_dir``; a later call with the same folder loads what is there and
    trains only the missing parts. A part that was not saved to its end is
    trained again."""
    classification = run["task"] == "classification"
    idx_path = f"{state_dir}/indexers"
    if saved := whole_copy(spark, idx_path):
        indexers = PipelineModel.load(saved)
    else:
        stages = []
        if classification:
            stages.append(fit_label_indexer(train, handle_invalid="keep"))
        stages.append(fit_slot_indexer(train, MAX_CATEGORIES, handle_invalid="keep"))
        indexers = PipelineModel(stages=stages)
        save_whole(spark, indexers.write().save, idx_path)
    indexed = indexers.transform(train)
    label = "indexed_label" if classification else "label"
    resumed = trained = 0
    models = []
    for part in part_plan(run["num_trees"], run["checkpoint_interval"]):
        path = f"{state_dir}/part-{part.index:04d}"
        if saved := whole_copy(spark, path):
            loader = RandomForestClassificationModel if classification else RandomForestRegressionModel
            models.append((part, loader.load(saved)))
            resumed += 1
            continue
        opts = forest_options(**{**_options(run), "num_trees": part.trees, "seed": SEED + part.index})
        learner = RandomForestClassifier if classification else RandomForestRegressor
        impurity = "gini" if classification else "variance"
        model = learner(labelCol=label, featuresCol="indexed_features", impurity=impurity, **opts).fit(indexed)
        save_whole(spark, model.write().save, path)
        models.append((part, model))
        trained += 1
    return {"indexers": indexers, "models": models, "resumed": resumed, "trained": trained}


def ensemble_scores(state: dict, rows: DataFrame, classification: bool) -> DataFrame:
    """Score rows with all parts: class probabilities (or predictions) are
    averaged over parts weighted by their tree counts, so the result is the
    forest of all trees."""
    out = state["indexers"].transform(rows)
    total = sum(p.trees for p, _ in state["models"])
    combined = None
    for i, (part, model) in enumerate(state["models"]):
        if classification:
            model = model.copy().setProbabilityCol(f"_p{i}").setRawPredictionCol(f"_r{i}").setPredictionCol(f"_y{i}")
            out = model.transform(out)
            term = F.transform(vector_to_array(f"_p{i}"), lambda v: v * (part.trees / total))
            combined = term if combined is None else F.zip_with(combined, term, lambda a, b: a + b)
        else:
            model = model.copy().setPredictionCol(f"_y{i}")
            out = model.transform(out)
            term = F.col(f"_y{i}") * (part.trees / total)
            combined = term if combined is None else combined + term
    if classification:
        pred = (F.array_position(combined, F.array_max(combined)) - 1).cast("double")
    else:
        pred = combined
    return out.withColumn("prediction", pred)


def resume_forest_training(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Grow the forest of every valid run in parts, each saved under
    ``state_dir`` when done (a new folder by default). After a stop, call again
    with the same folder: only what is missing is trained. One row per run:
    parts, trees, parts loaded from the saved state, parts trained by this
    call, and the finished forest's test metric."""
    base = state_dir or new_run_dir(spark, "resume_forest_training")
    log.info("forest parts are saved in %s", base)
    rows = []
    runs = valid_runs(spark, folder)
    examples = _examples(spark, folder, runs)
    for run in runs:
        train, test = _parts(examples, run)
        state_dir = f"{base}/run-{run['run_id']}"
        state = train_in_parts(spark, train, run, state_dir)
        classification = run["task"] == "classification"
        scored = ensemble_scores(state, test, classification)
        label = "indexed_label" if classification else "label"
        metric = "accuracy" if classification else "rmse"
        rep = split_report(scored.select(F.lit("test").alias("split"), "prediction", label),
                           prediction="prediction", label=label, metric=metric).where("split = 'test'")
        rows.append(rep.select(
            F.lit(run["run_id"]).cast("bigint").alias("run_id"),
            F.lit(len(state["models"])).alias("parts"),
            F.lit(run["num_trees"]).alias("trees"),
            F.lit(state["resumed"]).alias("resumed_parts"),
            F.lit(state["trained"]).alias("trained_parts"),
            F.lit(metric).alias("metric_name"),
            F.col("metric"),
        ))
    if not rows:
        return spark.createDataFrame([], "run_id bigint, parts int, trees int, resumed_parts int, "
                                     "trained_parts int, metric_name string, metric double")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
