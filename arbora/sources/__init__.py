"""Readers and writers: parquet tables, headered CSV, LIBSVM and delimited
labelled text."""

from arbora.sources.csv import read_csv_text, write_csv
from arbora.sources.delimited import check_labeled_lines, header_line, parse_labeled_lines, read_labeled_text
from arbora.sources.libsvm import check_svm_lines, parse_svm_lines, read_svm_text
from arbora.sources.tables import read_table

__all__ = [
    "check_labeled_lines",
    "check_svm_lines",
    "header_line",
    "parse_labeled_lines",
    "parse_svm_lines",
    "read_csv_text",
    "read_labeled_text",
    "read_svm_text",
    "read_table",
    "write_csv",
]
