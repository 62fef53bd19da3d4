"""Preparing text corpora for language-model training: filters, scoring, matching and tokens."""
