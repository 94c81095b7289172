"""Table operators: joins, profiles, imputation, category encoding, feature
preparation, splits and the regression stump."""

from arbora.operators.encode import (
    CategoryDictionary,
    decode,
    encode,
    encode_to_csv,
    encoded_rows,
    fit_dictionary,
    persist_dictionary,
    read_dictionary,
)
from arbora.operators.features import coerce_numbers, dense_examples, first_rows, with_split
from arbora.operators.impute import fill_means, fit_means
from arbora.operators.join import hot_keys, join_coverage, left_join
from arbora.operators.profile import (
    approx_cardinality,
    bin_edges,
    cardinality,
    column_means,
    distinct_values,
    profile,
)
from arbora.operators.stump import best_split

__all__ = [
    "CategoryDictionary",
    "approx_cardinality",
    "best_split",
    "bin_edges",
    "cardinality",
    "coerce_numbers",
    "column_means",
    "decode",
    "dense_examples",
    "distinct_values",
    "encode",
    "encode_to_csv",
    "encoded_rows",
    "fill_means",
    "first_rows",
    "fit_dictionary",
    "fit_means",
    "hot_keys",
    "join_coverage",
    "left_join",
    "persist_dictionary",
    "read_dictionary",
    "profile",
    "with_split",
]
