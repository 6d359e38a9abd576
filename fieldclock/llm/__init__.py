"""Prepare text corpora for training language models: extract, filter, deduplicate, decontaminate and tokenize.

The document operators expect an integer ``doc_id`` and a string ``text``. They preserve all input rows, including
duplicates and null ids, and append their result columns, overwriting any input column with the same name.
"""
