"""Secrets in texts: long strings, and whatever is given as a password, key or the
like, are found by patterns, and a random forest trained on labelled findings tells real secrets from hashes, numbers and
placeholders.

The forest sees a finding's length, how it changes between kinds of characters,
how much of it dictionary words cover, the folders and ending of its path, and
the words beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbora.llm.frames import saved

CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: A name that says a secret follows, and the value given for it. The value lies in
#: the last word of what is searched.
NAME = r"(?i)(?:passw|passphrase|passcode|pwd|secret|token|key|credential)[A-Za-z0-9_-]*[\"'\])]*(?:\s*[:=]|\s+is\s)"
NAMED = NAME + r"[:=>]*+\s*+[\"'`]*+([^\s\"'`,;]+)\S*$"
DICTIONARY_WORDS = 20_000
CONTEXT_SLOTS = 128
TRAINING_FINDINGS = 20_000
THRESHOLD = 0.5


def candidates(files: DataFrame) -> DataFrame:
    """Strings of at least 16 letters, digits and ``+/_=-``, and values of any
    length after a name such as password, token or key, from every ``text`` of
    ``files`` (doc_id, path, text): doc_id, path, ``word_no`` (position among the
    text's words), ``value`` and the words around it. Null texts have none."""
    words = files.select("doc_id", "path", "text", F.split("text", r"\s+").alias("words"))
    before = lambda ws, i, step: F.when(i >= step, F.get(ws, i - step))
    phrase = lambda ws, i: F.concat_ws(" ", before(ws, i, 2), before(ws, i, 1), F.get(ws, i))
    long = lambda w: (F.length(w) >= 16) & w.rlike(CANDIDATE)
    marked = lambda ws, likely: F.filter(F.transform(ws, lambda w, i: F.when(likely(w, i), i)), lambda i: i.isNotNull())
    # The array is handed to a function of its own, or each word would split the text anew.
    search = lambda find: F.transform(F.array("words"), find)[0]
    places = F.when(
        F.col("text").rlike(NAME), search(lambda ws: marked(ws, lambda w, i: long(w) | phrase(ws, i).rlike(NAMED)))
    ).otherwise(search(lambda ws: marked(ws, lambda w, i: long(w))))
    found = words.withColumn("places", places).where(F.size("places") > 0)
    found = found.select("doc_id", "path", "words", F.explode("places").alias("word_no"))
    near = lambda step: F.lower(F.coalesce(F.get("words", F.col("word_no") + step), F.lit("")))
    at = F.col("word_no")
    word = F.get("words", at)
    named = F.regexp_extract(phrase(F.col("words"), at), NAMED, 1)
    values = F.array_union(F.regexp_extract_all(word, F.lit(f"({CANDIDATE})")), F.array(named))
    found = found.select(
        "doc_id",
        "path",
        "word_no",
        F.explode(values).alias("value"),
        near(-2).alias("before_2"),
        near(-1).alias("before_1"),
        near(1).alias("after_1"),
    )
    return found.where("value != ''")


def frequent_words(files: DataFrame, size: int = DICTIONARY_WORDS) -> DataFrame:
    """The ``size`` words of four letters or more that most texts hold."""
    words = files.select(F.explode(F.array_distinct(F.split(F.lower("text"), "[^a-z]+"))).alias("part"))
    counts = words.where("length(part) >= 4").groupBy("part").count()
    return counts.orderBy(F.desc("count"), "part").limit(size).select("part")


def features(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``found`` with the numbers that the forest is trained on."""
    value = F.col("value")
    finding = ["doc_id", "word_no", "value"]
    parts = found.select(*finding, F.explode(F.array_distinct(F.split(F.lower(value), "[^a-z]+"))).alias("part"))
    covered = parts.join(F.broadcast(dictionary), "part").groupBy(*finding).agg(F.sum(F.length("part")).alias("covered"))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length(value)
    numbers = {
        "size": F.length(value).cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "marks": share("[^A-Za-z0-9]"),
        "beyond_hex": share("[g-zG-Z]"),
        "letter_to_digit": share("[A-Za-z](?=[0-9])"),
        "digit_to_letter": share("[0-9](?=[A-Za-z])"),
        "case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeats": share(r"(.)(?=\1)"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "ending": F.regexp_extract(F.coalesce("path", F.lit("")), r"\.([A-Za-z0-9]+)$", 1),
        "folder": F.regexp_extract(F.coalesce("path", F.lit("")), r"([^/]*)/[^/]*$", 1),
    }
    found = found.withColumns(numbers).join(covered, finding, "left")
    return found.withColumn("covered", F.coalesce("covered", F.lit(0)) / F.length(value))


NUMBERS = (
    "size", "digits", "capitals", "marks", "beyond_hex", "letter_to_digit", "digit_to_letter", "case_changes",
    "repeats", "distinct", "covered",
)


def fit_forest(labelled: DataFrame, *, limit: int = TRAINING_FINDINGS, seed: int = 17) -> PipelineModel:
    """A forest of 40 trees from at most ``limit`` findings with a boolean
    ``secret``, chosen by a hash of the finding."""
    sample = labelled.where("secret is not null").withColumn("label", F.col("secret").cast("double"))
    sample = sample.orderBy(F.xxhash64("doc_id", "word_no", "value"), "value").limit(limit)
    context = FeatureHasher(
        inputCols=["before_2", "before_1", "after_1", "ending", "folder"], outputCol="context", numFeatures=CONTEXT_SLOTS
    )
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, featureSubsetStrategy="onethird", seed=seed)
    joined = VectorAssembler(inputCols=[*NUMBERS, "context"], outputCol="features")
    return Pipeline(stages=[context, joined, forest]).fit(saved(sample))


def scan_secrets(files: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every candidate in ``files`` (doc_id, path, text) with the forest's
    ``score`` and ``is_secret``.

    ``labelled`` (doc_id, value, secret) says of some findings in these files
    whether they are secrets. Findings that repeat in a text are answered each.
    Where none has a label, nothing can be learnt: ``score`` and ``is_secret``
    are null. Where all have the same one, every finding gets it.
    """
    found = saved(features(candidates(files), frequent_words(files)))
    known = labelled.groupBy("doc_id", "value").agg(F.max("secret").alias("secret"))
    labelled = found.join(known, ["doc_id", "value"])
    kinds = [r["secret"] for r in labelled.where("secret is not null").select("secret").distinct().collect()]
    if len(kinds) == 2:
        scored, score = fit_forest(labelled).transform(found), vector_to_array("probability")[1]
    else:
        scored, score = found, F.lit(float(kinds[0]) if kinds else None).cast("double")
    return scored.select(
        "doc_id", "path", "word_no", "value", score.alias("score"), (score >= THRESHOLD).alias("is_secret")
    )
