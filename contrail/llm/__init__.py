"""Preparing text corpora for language-model training: filtering, near-duplicate
removal, decontamination, mixing, sharding and archive handling."""
