"""arbora: table preparation and tree-ensemble jobs on Spark.

Raw text tables (CSV exports, delimited rating files, LIBSVM lines) go in;
profiles, category dictionaries, labelled feature vectors, trained forests and
boosted trees, predictions, metrics and model structure come out, all as
ordinary Spark DataFrames.
"""

__version__ = "0.1.0"
