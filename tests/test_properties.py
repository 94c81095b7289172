"""Property tests: generated inputs, checked against the rules' definitions."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import SparseVector

from arbora.functions import number_or_null
from arbora.sources import parse_svm_lines

NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
EDGE = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")

texts = st.text(alphabet=st.sampled_from(list("0123456789+-.eEdfxN aIn_,\t\x01")), max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=200))
def test_number_rule_matches_its_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(number_or_null("t")).collect()]
    for v, g in zip(values, got):
        t = EDGE.sub("", v)
        expected = float(t) if NUM.fullmatch(t) else None
        assert g == expected, (v, g, expected)


entries = st.dictionaries(
    st.integers(min_value=0, max_value=29),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    max_size=12,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([0.0, 1.0, 2.5]), entries, st.sampled_from([" ", "  ", "\t"])),
                min_size=1, max_size=30))
def test_libsvm_lines_round_trip(spark, examples):
    lines = []
    for i, (label, feats, sep) in enumerate(examples):
        tokens = [repr(label)] + [f"{k + 1}:{v!r}" for k, v in sorted(feats.items())]
        lines.append((i, sep.join(tokens) + (sep if i % 2 else "")))
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    got = {r.line_id: (r.label, r.features) for r in parse_svm_lines(df, width=30).collect()}
    for i, (label, feats, _) in enumerate(examples):
        items = sorted(feats.items())
        assert got[i] == (label, SparseVector(30, [k for k, _ in items], [v for _, v in items]))
