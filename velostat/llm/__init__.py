"""Corpus preparation for language-model training: de-duplication, filtering, mixing, sharding and token output."""
