import pytest
from pyspark.errors import PySparkException
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from arbora.sources import (
    check_labeled_lines,
    check_svm_lines,
    header_line,
    parse_labeled_lines,
    parse_svm_lines,
    read_csv_text,
    read_labeled_text,
    read_svm_text,
    write_csv,
)

FOUR_ROWS = ["l,b,c,d", "0,2,,3", "1,7,5,1", "0,1,2,", "1,,,"]


def lines_frame(spark, lines, file_name="f.csv"):
    return spark.createDataFrame(
        [(i, file_name, line) for i, line in enumerate(lines)], "line_id bigint, file_name string, line string"
    )


def test_labeled_lines_label_first(spark):
    df = lines_frame(spark, FOUR_ROWS)
    got = parse_labeled_lines(df, header_line(df), label_position=0).orderBy("line_id").collect()
    assert [(r.label, r.features) for r in got] == [
        (0.0, SparseVector(3, [0, 2], [2.0, 3.0])),
        (1.0, SparseVector(3, [0, 1, 2], [7.0, 5.0, 1.0])),
        (0.0, SparseVector(3, [0, 1], [1.0, 2.0])),
        (1.0, SparseVector(3, [], [])),
    ]


def test_labeled_lines_missing_label_fails(spark):
    df = lines_frame(spark, FOUR_ROWS)
    with pytest.raises(PySparkException, match="missing or blank label"):
        parse_labeled_lines(df, header_line(df), label_position=-1).collect()
    kept = parse_labeled_lines(df, header_line(df), label_position=-1, on_error="drop").collect()
    assert len(kept) == 2


def test_labeled_lines_drop_every_header_and_check_counts(spark):
    lines = ["a,b,y", " 1, 2 ,0", "a,b,y", "3,,1", "x,2,1", "1,2,3,4"]
    df = lines_frame(spark, lines)
    header = header_line(df)
    ok = parse_labeled_lines(df, header, on_error="drop").orderBy("line_id").collect()
    assert [(r.line_id, r.label, r.features) for r in ok] == [
        (1, 0.0, SparseVector(2, [0, 1], [1.0, 2.0])),
        (3, 1.0, SparseVector(2, [0], [3.0])),
    ]
    c = check_labeled_lines(df, header).first()
    assert (c.lines, c.header_lines, c.data_lines, c.blank_fields, c.padded_lines, c.bad_lines) == (6, 2, 4, 1, 1, 2)


def test_pipe_delimiter_is_literal(spark):
    df = lines_frame(spark, ["a|b|y", "1|2|0"])
    row = parse_labeled_lines(df, header_line(df), delimiter="|").first()
    assert row.features == SparseVector(2, [0, 1], [1.0, 2.0])


def test_libsvm_lines(spark):
    lines = ["0 1:2 3:3", "1 1:7 2:5 3:1", "0.0  1:1 2:2 ", "1", "", "# comment", "1.0 2:0"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    got = parse_svm_lines(df).orderBy("line_id").collect()
    assert [(r.line_id, r.label, r.features) for r in got] == [
        (0, 0.0, SparseVector(3, [0, 2], [2.0, 3.0])),
        (1, 1.0, SparseVector(3, [0, 1, 2], [7.0, 5.0, 1.0])),
        (2, 0.0, SparseVector(3, [0, 1], [1.0, 2.0])),
        (3, 1.0, SparseVector(3, [], [])),
        (6, 1.0, SparseVector(3, [1], [0.0])),
    ]
    c = check_svm_lines(df).first()
    assert (c.lines, c.examples, c.skipped, c.width, c.labels, c.explicit_zeros, c.repeated_lines) == (
        7, 5, 2, 3, 2, 1, 0)


def test_libsvm_rejects_bad_tokens_and_indices_beyond_width(spark):
    bad = spark.createDataFrame([(0, "1 a:2")], "line_id bigint, line string")
    with pytest.raises(PySparkException, match="index:value"):
        parse_svm_lines(bad, width=5).collect()
    wide = spark.createDataFrame([(0, "1 7:2")], "line_id bigint, line string")
    with pytest.raises(PySparkException, match="beyond"):
        parse_svm_lines(wide, width=5).collect()


def test_csv_drops_malformed_lines_whatever_is_selected(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w") as fh:
        fh.write("a,b,c\n1,2,3\n4,5\n6,7,8,9\n10,,12\n")
    df = read_csv_text(spark, path)
    assert sorted(df.collect(), key=str) == sorted([("1", "2", "3"), ("10", None, "12")], key=str)
    assert df.count() == 2 and df.select("a").count() == 2


def test_csv_round_trip_keeps_spaces_quotes_and_refuses_existing(spark, scratch):
    # Values made up for the test, chosen to need quoting.
    rows = [(" a ", 'say "hi"', "x,y"), ("\tb", None, "z ")]
    df = spark.createDataFrame(rows, "p string, q string, r string")
    out = f"{scratch}/out"
    assert write_csv(df, out) == "written"
    back = read_csv_text(spark, out)
    assert sorted(back.collect(), key=str) == sorted(rows, key=str)
    # In this format an empty field is null, so an empty string reads back as null.
    empty = f"{scratch}/empty"
    write_csv(spark.createDataFrame([("",)], "e string"), empty)
    assert read_csv_text(spark, empty).first()["e"] is None
    assert write_csv(df.select(F.lit(1).alias("z")), out) == "exists"
    assert sorted(read_csv_text(spark, out).collect(), key=str) == sorted(rows, key=str)


def test_labeled_text_files_drop_the_header_of_every_part(spark, scratch):
    for part, rows in enumerate([FOUR_ROWS[1:3], FOUR_ROWS[3:]]):
        with open(f"{scratch}/part-{part}.csv", "w") as fh:
            fh.write("\n".join([FOUR_ROWS[0], *rows]) + "\n")
    got = read_labeled_text(spark, scratch, label_position=0).collect()
    assert sorted((r.label, tuple(r.features.toArray())) for r in got) == sorted([
        (0.0, (2.0, 0.0, 3.0)), (1.0, (7.0, 5.0, 1.0)), (0.0, (1.0, 2.0, 0.0)), (1.0, (0.0, 0.0, 0.0))])


def test_libsvm_text_files(spark, scratch):
    with open(f"{scratch}/a.txt", "w") as fh:
        fh.write("0 1:2 3:3\n# note\n1 1:7 2:5 3:1\n\n")
    got = read_svm_text(spark, f"{scratch}/a.txt").collect()
    assert sorted((r.label, r.features.size) for r in got) == [(0.0, 3), (1.0, 3)]
