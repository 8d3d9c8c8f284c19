"""Preparation of text corpora for language-model training: deduplication, filtering, mixing,
sharding, formatting and tokenised output.  Nothing outside this package imports it."""
