"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents or web captures:
quality rules and classifiers, near-duplicate and repeated-passage removal,
benchmark decontamination, tokenisation and URL and capture handling.
"""
