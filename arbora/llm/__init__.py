"""Preparation of text corpora for language-model training: quality rules,
exact and near copies, personal data, secrets, toxicity, tokens and packing,
web archives and mail-style conversations. One module per job; nothing outside
this package imports it."""
