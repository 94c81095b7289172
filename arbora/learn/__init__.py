"""Tree ensembles on MLlib: indexers, forests, boosted trees, metrics and
model inspection as DataFrames."""
