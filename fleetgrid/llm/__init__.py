"""Preparation of text corpora for language-model training: each operator takes and returns DataFrames."""
